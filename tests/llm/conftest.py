import pytest

# Made-up texts for the tests: copies, runs of white space, very long words, other scripts and rows without text.
TEXTS = [
    None, "", "   ", "a", "one two", "the cat sat on the mat the cat sat on the mat",
    "the cat sat on the mat the cat sat on the mat", "THE CAT\tsat\non  the mat", "x" * 70_000, "la  maison\n\n est\r\nici",
    "日本語 のテキスト 🙂🙂", "1 2 3 4 5", "it's <|endoftext|> we'll", "\x00 odd \x1c\x85 ends ", "word " * 3000,
]


@pytest.fixture(scope="session")
def texts():
    return list(enumerate(TEXTS))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, i, "clash") for i, text in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, train int, fingerprint string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
