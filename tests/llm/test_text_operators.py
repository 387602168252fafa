import collections
import hashlib
import math
import os
import re
import tracemalloc
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nodepulse.llm import arrays, bpe, html, langid, lm, packing, pii, quality, simhash, topk, urls

FOLDER = os.environ["TOKENIZER_DIR"]


def fold(i, n=5):
    return zlib.crc32(str(i).encode()) % n


def test_scores_by_single_words_are_exact(docs, no_docs, texts):
    train = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    words = {i: [*(text or "").encode().lower().split(), None] for i, text in texts}
    counts = collections.Counter(w for i, found in words.items() if fold(i) != 1 for w in found)
    total = sum(counts.values())
    rows = lm.language_model_scores(docs, train).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (fold(row.doc_id) == 1, len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert lm.language_model_scores(no_docs, train).count() == 0


@pytest.mark.parametrize("held", [lm.HELD, 300])
def test_scores_by_word_pairs_are_near_exact_ones(spark, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD", held)
    monkeypatch.setattr(lm, "PART", 100_000)
    rng = np.random.default_rng(1)
    # Over a million tokens in which most pairs are rare; two texts share an id.
    made = [(max(i, 1), " ".join(f"w{k}" for k in rng.zipf(1.3, 6000) % 50_000)) for i in range(400)]
    counts, pairs = collections.Counter(), collections.Counter()
    for _, text in made[20:]:
        found = [*text.split(), None]
        counts.update(found)
        pairs.update(zip([None, *found], found, strict=False))
    total, expected = sum(counts.values()), []
    for i, text in made[:40]:
        found, score, base = [*text.split(), None], 0.0, 0.0
        for before, word in zip([None, *found], found, strict=False):
            single = (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
            base += math.log10(single)
            score += math.log10(0.9 * pairs[before, word] / counts[before] + 0.1 * single if counts[before] else single)
        expected.append((i, base, score))
    docs = spark.createDataFrame(made, "doc_id bigint, text string").repartition(4)
    rows = lm.language_model_scores(docs, F.col("doc_id") >= 20).where("doc_id < 40").collect()
    assert len(rows) == 40
    for row, (i, base, score) in zip(sorted(rows, key=lambda r: (r.doc_id, r.base_score)), sorted(expected), strict=True):
        assert row.doc_id == i and math.isclose(row.base_score, base, rel_tol=1e-9)
        assert abs(row.score - score) / 6001 < 0.03  # a count's level is off by a fifth at most, so by 0.08 in the logarithm


def test_a_large_filter_is_read_once_for_many_texts(spark, monkeypatch, tmp_path):
    made = [(i, " ".join(f"w{(i * k) % 97}" for k in range(200))) for i in range(300)]  # made-up texts
    docs, read = spark.createDataFrame(made, "doc_id bigint, text string").repartition(2), lm.read_filter

    def counted(files):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from read(files)

    expected = sorted(lm.language_model_scores(docs, F.lit(True)).collect())
    monkeypatch.setattr(lm, "read_filter", counted)
    monkeypatch.setattr(lm, "CACHED", -1)
    monkeypatch.setattr(lm, "SLICE", 5000)
    assert sorted(lm.language_model_scores(docs, F.lit(True)).collect()) == expected
    assert len(list(tmp_path.iterdir())) == 2  # once for each task


def test_looking_up_many_tokens_takes_little_memory():
    rng = np.random.default_rng(3)
    slices = [lm.mix(rng.integers(0, 1 << 22, 1 << 18, dtype=np.uint64)) for _ in range(lm.AT_ONCE >> 18)]
    bits = np.frombuffer(lm.filter_of(slices[0], np.ones(1 << 18, dtype=np.int64)), dtype=np.uint8)
    tracemalloc.start()
    once = lm.each_once(x.copy() for x in slices)
    found = lm.look_up(once, [(part, bits) for part in range(64)], 64)
    last = lm.picked(slices[-1], once, found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20  # beside the tokens themselves
    assert (last == lm.probe(bits, slices[-1])).all() and (lm.picked(slices[0], once, found) > 0).all()


def test_filter_gives_quantised_counts_back():
    rng = np.random.default_rng(2)
    keys, counts = rng.integers(0, 2**63, 50_000, dtype=np.uint64), rng.zipf(1.5, 50_000) % 10_000 + 1
    bits = np.frombuffer(lm.filter_of(keys[:40_000], counts[:40_000]), dtype=np.uint8)
    found = lm.probe(bits, keys)
    ratio = found[:40_000] / counts[:40_000]
    assert (ratio > 0.8).all() and (ratio < 1.25).mean() > 0.99 and (found[40_000:] > 0).mean() < 0.01


def test_near_duplicate_groups_match_all_pairs(docs, no_docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_near_pairs_lose_no_link(spark):
    prints = [0, 1, 3, 7, -1, -2, 1 << 62, (1 << 62) | 1, 0xF0F0, 0xF0F3, 0x0F0F << 40]
    rows = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {(r.a, r.b) for r in rows} == expected


def test_near_pairs_of_a_small_table_are_not_broadcast(spark):
    prints = arrays.stored(spark.range(100).withColumnRenamed("id", "fingerprint"), "fingerprints")
    assert "Broadcast" not in simhash.near_pairs(prints)._jdf.queryExecution().executedPlan().toString()


def test_byte_pairs_match_the_reference_tokenizer(docs, no_docs, texts):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in bpe.token_digests(docs, ranks).collect()}
    for i, text in texts:
        ids = plain.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_documents(no_docs, ranks).count() == 0
    assert bpe.encode_documents(docs.where("doc_id < 3"), ranks).where("size(ids) = 0").count() == 2


def test_every_token_is_packed_once(docs, no_docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        text_of = file.read()
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    ids = {i: np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, text in texts}
    pieces, sequences = packing.pack_documents(docs, text_of, window=64).collect(), {}
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    covered = collections.Counter((p.doc_id, p.start + k) for p in pieces for k in range(p.length))
    assert set(covered.values()) == {1} and len(covered) == sum(map(len, ids.values()))
    ends = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        ends.append(end)
    assert max(ends) <= 64 and sum(end < 64 for end in ends) <= 1
    assert packing.pack_documents(no_docs, text_of).count() == 0


def test_long_white_space_is_encoded_by_the_tokenizer_itself():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    model = Tokenizer.from_str(tokenizer)
    for text in ("a" + " " * 2_000_000 + "b", " \n" * 6000, "été\u2003 42"):
        assert packing.encoder(tokenizer)(text) == np.array(model.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_language_of_held_out_documents(spark):
    languages = {"en": "the of and that with this", "de": "der und nicht mit einer ist", "fr": "les des une est dans pour"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words.split(), 20)), lang) for i in range(100) for lang, words in languages.items()]
    rows = [(k, text, lang) for k, (_, text, lang) in enumerate(rows)] + [(900, None, "en"), (901, "12 !", "en"), (902, "x" * 9999, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in langid.detect_language(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[k].lang_pred == lang for k, _, lang in rows if k < 900 and k % 5 == 0)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert {r.lang_pred for r in langid.detect_language(docs, F.lit(False)).collect()} == {"und"}


def test_quality_counts_and_cutoffs(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert (rows[i]._n_words, rows[i]._word_chars, rows[i]._n_dup_lines, rows[i]._n_repeat_words) == expected
    assert quality.judge_quality(no_docs, labels).count() == 0
    good = " ".join(f"word{k}" for k in range(60))
    made = [(i, good + (" #" * 60 if i % 10 == 0 else f" {i}"), "en") for i in range(6000)]
    made = spark.createDataFrame(made, "doc_id bigint, text string, lang string").repartition(8)
    judged = quality.judge_quality(made, made.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality")))
    assert judged.where("_kept != (doc_id % 10 != 0)").count() == 0


def test_every_label_counts_for_cutoffs(spark):
    good = " ".join(f"word{k}" for k in range(60))
    row = F.when(F.col("id") >= 5000, F.struct(F.lit("short").alias("text"), F.lit("en").alias("lang")))
    row = row.otherwise(F.struct(F.when(F.col("id") % 10 == 0, good + " #" * 60).otherwise(good).alias("text"), F.lit("la").alias("lang")))
    docs = spark.range(0, 250_000, 1, 8).select(F.col("id").alias("doc_id"), row.alias("row")).select("doc_id", "row.*")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    judged = quality.judge_quality(docs.where("doc_id < 5000 or doc_id % 100 = 1"), labels)
    assert judged.where("lang = 'la' and _kept != (doc_id % 10 != 0)").count() == 0


def test_binomial_tail_of_many_labels(spark):
    def exact(k, n, p):
        terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
        return max(terms) + math.log(sum(math.exp(x - max(terms)) for x in terms))

    cases = [(0, 1), (0, 4000), (3, 4000), (2400, 1_000_000), (2500, 1_000_000), (24_000, 10_000_000)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select("k", "n", quality.log_tail(F.col("k"), F.col("n"), 0.0025))
    assert all(math.isclose(found, exact(k, n, 0.0025), rel_tol=1e-5, abs_tol=1e-6) for k, n, found in rows.collect())


def test_personal_data_places(spark):
    made = [  # invented addresses and numbers
        (1, "🙂 mail a.b@c.de, 10.0.0.1 and 10.0.0.300; +1 (555) 010-9999"),
        (2, "4111 1111 1111 1111 or 4111 1111 1111 1112"), (3, None), (4, "1 " * 50_000), (5, "a." * 50_000 + "@b.c"),
    ]
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    shown = dict(pii.find_personal_data(docs).select("doc_id", pii.show_spans("spans")).collect())
    assert shown == {1: "email:7:15,ip:17:25,phone:42:59", 2: "card:0:19", 3: "", 4: "", 5: "email:0:100004"}
    masked = dict(pii.mask_personal_data(docs).collect())
    assert masked[1] == "🙂 mail <email>, <ip> and 10.0.0.300; <phone>" and masked[3] is None
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_contexts_disclose_identifiers(spark):
    rows = [(i, f"text {i} contact me user{i}@mail.example now") for i in range(40)] + [(99, "so contact me 5550123456 now")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert pii.find_personal_data(docs).where("doc_id = 99").select(pii.show_spans("spans")).first()[0] == "email:14:24"


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for i, v in rows if v and None not in v and v[0] == v[0]}
    expected = set()
    for i in [i for i in whole if i % 50 == 0]:
        order = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:10]
        expected |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(order)}
    assert set(map(tuple, topk.top_inner_products(vectors, F.col("vec_id") % 50 == 0).collect())) == expected
    assert topk.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    body = (
        "<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><header><h1>Title &amp; more</h1></header>"
        "<p>First <b>long</b>\n paragraph of the text.<p>Second one, with a <a href=y>link</a>.<form>Name</form></article>"
        "<section id=comments><p>Nice!</p></section><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", body), (2, None, None), (3, "v", "<p"), (4, "w", "plain")], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert found[1] == "Title & more\nFirst long paragraph of the text.\nSecond one, with a link."
    assert found[2] == "" and found[4] == "plain"


def test_main_text_is_whole_without_an_article_element():
    half = "<div>" + "".join(f"<p>{c * 299}.</p>" for c in "abcde") + "</div>"
    links = "<div><h3>More</h3><ul>" + "<li><a href=x>Another page</a></li>" * 5 + "</ul></div>"
    lines = html.main_text(f"<div><h1>Title</h1>{links}{half}<h2>Part two</h2>{half}<h2>See also</h2>{links}</div>{links}").split("\n")
    paragraphs = [c * 299 + "." for c in "abcde"]
    assert lines == ["Title", *paragraphs, "Part two", *paragraphs]
    assert html.main_text(f"<div><h1>Site</h1><article>{half}</article>{links}</div>").split("\n") == paragraphs


def test_url_rules_and_templates(spark):
    rules = {"net/": "allow", "b.net/x/": "block"}
    urls_of = ["http://A.b.net/x/1?q", "https://b.net/y", "c.net/x/", None, "http://b.net", "http://other.org/x/1#t", "http://xb.net/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls_of)), "page_id int, url string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.b.net", "/x/1", "b.net/x/", "block") and found[1] == ("b.net", "/y", "net/", "allow")
    assert found[2] == found[3] == ("", "", None, "allow") and found[4] == ("b.net", "", None, "allow")
    assert found[5] == ("other.org", "/x/1", None, "allow") and found[6] == ("xb.net", "/x/1", "net/", "allow")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_unlisted_sections_are_not_blocked_with_others(spark):
    rules = {"net/es/": "block", "net/fr/": "block", "deep.org/a/b/c/bad/": "block"}
    sections = ["es", "fr", *(f"s{k}" for k in range(28))]
    made = [(f"http://big.net/{s}/{i}", s in ("es", "fr")) for s in sections for i in range(20)]
    made += [(f"http://big.net/{s}", False) for s in sections[2:]]
    made += [(f"http://deep.org/a/b/c/{s}/{i}", s == "bad") for s in ("bad", "good") for i in range(20)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(made)], "page_id int, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i] == "block" for i in range(len(made))] == [blocked for _, blocked in made]


def test_pages_like_mostly_blocked_ones_are_blocked(spark):
    rules = {f"big.org/user/{i}/": "block" for i in range(30)}
    made = [f"http://big.org/user/{i}/{k}" for i in range(40) for k in range(10)] + [f"http://big.org/news/{k}" for k in range(200)]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id int, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert all((found[i] == "block") == ("/user/" in url) for i, url in enumerate(made))


@pytest.mark.parametrize("wrapper", ["div class='has-sidebar'", "div class='no-sidebar wide'", "div class='with-nav'", "form id=aspnet", "div class='widget'"])
def test_wrappers_of_the_page_are_no_side_parts(wrapper):
    text = "<h1>Title</h1>" + "".join(f"<p>{c * 299}.</p>" for c in "abcde")
    side = "<div class=sidebar><p>More to read</p></div><form><p>Your name</p></form>"
    page = f"<{wrapper}>{side}<div>{text}</div></{wrapper.split()[0]}><footer>us</footer>"
    assert html.main_text(page).split("\n") == ["Title", *(c * 299 + "." for c in "abcde")]


def test_each_row_is_masked_by_its_own_text(spark):
    made = [(1, "write to a.b@c.de now", 5), (1, "a clean text without any", 6), (2, "then 10.0.0.1", 7)]  # invented addresses
    docs = spark.createDataFrame(made, "doc_id bigint, text string, spans int")
    assert {tuple(r) for r in pii.mask_personal_data(docs).collect()} == {
        (1, "write to <email> now", 5), (1, "a clean text without any", 6), (2, "then <ip>", 7)
    }


def test_contexts_reach_across_identifiers(spark):
    rows = [(i, f"call us{i}@mail.example or us{i + 1}@mail.example") for i in range(40)] + [(99, "call 5550123456 or 5550198765")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = pii.find_personal_data(docs).where("doc_id = 99").select(pii.show_spans("spans")).first()[0]
    assert found == "email:5:15,email:19:29"


def test_stored_results_are_made_from_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    found = [n for (n,) in arrays.stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n bigint"), "sizes").collect()]
    assert sum(found) == 5000 and max(found) <= arrays.ROWS
