from eventlake import schemas
from eventlake.operators import ingest as ingest_ops
from eventlake.sources.tables import read_source, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_json_documents_read_with_declared_schema_match_parquet(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "activity_docs")
    exported = str(tmp_path / "docs")
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    docs.write.options(**micros).json(exported)
    from_json = read_source(spark, "json", micros, schemas.ACTIVITY_DOCS, exported)
    assert from_json.schema == docs.schema
    assert _rows(ingest_ops.flatten_activity(from_json)) == _rows(ingest_ops.flatten_activity(docs))


def test_csv_extract_is_conformed_to_the_entity_schema(spark, sf001, tmp_path):
    accounts = read_table(spark, sf001, "accounts")
    exported = str(tmp_path / "accounts")
    options = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    accounts.write.options(**options).csv(exported)
    back = read_source(spark, "csv", options, schemas.ACCOUNTS, exported)
    assert back.schema == accounts.schema
    assert back.count() == accounts.count()
    assert _rows(back.select("id", "updated_at")) == _rows(accounts.select("id", "updated_at"))
