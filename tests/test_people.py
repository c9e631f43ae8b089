"""Linked accounts and the inventory of personal data; names, addresses and numbers here are made up for the tests."""

import pytest
import regex
from helpers import assert_same_rows, duck

from eventlake import schemas
from eventlake.operators import people as ops
from eventlake.plans import people


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_linked_accounts_match_sql(spark, request, sf):
    base = request.getfixturevalue(sf)
    assert assert_same_rows(people.linked_accounts(spark, base), duck(base), ops.LINKED_ACCOUNTS_SQL) > 0


def test_chains_of_former_addresses_link_accounts(spark):
    accounts = spark.createDataFrame([(9, "d@x.org"), (4, None), (5, " ")], "id long, email string")
    image = "struct<email:string>"
    steps = [(2, ("a@x.org",), (" B@x.org ",)), (7, None, ("b@X.org",)), (7, ("b@x.org",), ("c@x.org",)), (9, ("C@x.org",), None)]
    changes = spark.createDataFrame(steps, f"id long, before {image}, after {image}")
    got = sorted(map(tuple, ops.linked_accounts(accounts, changes).collect()))
    assert got == [(2, 2, 3, 4), (4, 4, 1, 0), (5, 5, 1, 0), (7, 2, 3, 4), (9, 2, 3, 4)]


@pytest.mark.parametrize("text,kind", [
    ("write to ann@mail.example.org.", "email"), ("é@ü.de", "email"), ("a@b", None), ("a@b..org", None), ("a@b.c1", None), (" @b.org", None),
    ("+1 555 0100 0199", "phone"), ("(555) 010-0199", "phone"), ("555-0100-0199,", "phone"), ("1555-0100-0199", None), ("(555) 010-01990", None)])
def test_forms_of_personal_data(spark, text, kind):
    found = ops.personal_data_inventory({"t": spark.createDataFrame([(text, (text,)), (None, None)], "a string, b struct<c:string>")})
    assert sorted(map(tuple, found.collect())) == ([("t", "a", kind, 1, 1), ("t", "b.c", kind, 1, 1)] if kind else [])


def test_inventory_matches_a_plain_search(spark, odd):
    def values(row, path):
        for name in path.split("."):
            row = row and row[name]
        return row

    patterns = {kind: regex.compile(pattern) for kind, pattern in ops.PERSONAL_DATA.items()}
    want = set()
    for table in schemas.TABLES:
        rows = spark.read.schema(schemas.TABLES[table]).parquet(f"{odd}/{table}.parquet").collect()
        for name in ops.text_fields(schemas.TABLES[table]):
            filled = [v for v in (values(r, name) for r in rows) if v is not None]
            for kind, pattern in patterns.items():
                if hits := sum(bool(pattern.search(v)) for v in filled):
                    want.add((table, name, kind, hits, len(filled)))
    assert {tuple(r) for r in people.personal_data_inventory(spark, odd).collect()} == want and want
