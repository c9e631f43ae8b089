import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return {name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read()
            for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
