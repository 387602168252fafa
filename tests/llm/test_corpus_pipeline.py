import random

import pytest

import corpus_pipeline
from nodepulse.llm import jobs

SYLLABLES = {"en": "the ing and er st ou ght wh".split(), "el": "και το στη ρα μου νε θα φη".split()}
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(lang, seed):
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(150))
    return " ".join(words)


@pytest.fixture
def store(spark, tmp_path):
    def write(rows):
        docs = [(i, text, lang, "made up", len(text or "")) for i, text, lang in rows]
        spark.createDataFrame(docs, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
        labels = [(i, 1, 0) for i, _, _ in rows[::2]]
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_stages_keep_clean_documents_and_pack_them_whole(spark, store):
    clean = [(i, made_up_text(lang, i), lang) for i, lang in enumerate(["en", "el"] * 30)]
    # The address is made up for the test.
    mail = (70, clean[3][1] + " " + made_up_text("el", 70) + " write to someone@example.org", "el")
    odd = [(80, None, "en"), (81, "", None), (82, "too short", "en"), (83, "12 34 56 " * 40, None)]
    copies = [(90 + k, clean[k % 2][1].upper() if k == 4 else clean[k % 2][1], None) for k in range(6)]
    folder = store([*clean, mail, *odd, *copies])

    docs, seen = jobs.table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = corpus_pipeline.stored(docs, "stage")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    whole = {i for i, _, _ in clean} | {70}
    assert set(seen["quality rules"]) == whole | set(range(90, 96))
    assert set(seen["near duplicates"]) == set(seen["personal data"]) == whole
    assert "someone@example.org" not in seen["personal data"][70].text
    assert all(r.n_chars == len(r.text) for r in seen["personal data"].values())
    assert all(seen["personal data"][i].text == text for i, text, _ in clean)

    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == whole
    for rows in pieces.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == rows[0].doc_tokens


def test_no_documents_give_no_sequences(spark, store):
    found = corpus_pipeline.run(spark, store([]))
    assert found.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(found.columns)
