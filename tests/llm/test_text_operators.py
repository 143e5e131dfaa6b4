"""Text operators on small rows built here (all texts are made up), checked
against plain versions, and on empty tables and odd rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import repeats, simhash
from lakeworks.llm.decontamination import find_passages
from lakeworks.llm.exact_duplicates import exact_duplicates
from lakeworks.llm.jobs import hash_fold, word_tokenizer
from lakeworks.llm.language import identify_languages
from lakeworks.llm.main_text import article_path, article_text, extract_main_text, folded, read_page
from lakeworks.llm.packing import best_fit, pack_documents, pack_pieces
from lakeworks.llm.quality import quality_scores
from lakeworks.llm.suffixes import suffix_array
from lakeworks.llm.tokens import text_tokenizer
from lakeworks.llm.toxicity import toxicity_scores
from lakeworks.llm.urls import UrlRule, filter_urls

SCHEMA = "doc_id long, text string, id long, n long, digest string, source string, lang string"
WORDS = "river stone garden window letter summer market silver forest bridge candle winter".split()


def prose(seed, count, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, very long, repeated and near-equal texts."""
    long = prose(1, 30_000)
    out = [None, "", "  \n", "One", "one", long, long, long + " end", prose(2, 300), prose(2, 300) + " x",
           "É über naïve 漢字 😀 <|endoftext|> don't", prose(3, 90) + "\n" + prose(4, 90), prose(5, 20) + " " + prose(4, 90)]
    return out + [prose(s, 150) for s in range(10, 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, -1, -1, "other", None if i % 7 == 0 else f"site{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(3, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, prose(4, 60)), (2, None), (3, ""), (4, prose(99, 40))], "item_id long, text string")


def test_exact_duplicates_match_grouping(docs, texts):
    got = {r["doc_id"]: r for r in exact_duplicates(docs, counters=2).collect()}
    for i, text in enumerate(texts):
        same = [k for k, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_one_row_of_each_text_stays_whatever_the_ids(spark, benchmark, tmp_path):
    story, other, leak = prose(60, 200), prose(61, 200), prose(4, 60)
    rows = [(1, story), (1, story), (None, other), (None, other), (2, "short one"), (3, "short one"), (3, "short one"),
            (4, prose(62, 200)), (4, leak), (5, prose(63, 300)), (5, prose(63, 300) + " x"), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for counters in (1, 1024):
        kept = [r["text_sha256"] for r in exact_duplicates(docs, counters=counters).where("kept").collect()]
        assert len(kept) == len(set(kept)) == len({t or "" for _, t in rows})
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.withColumns({"row_key": F.lit("mine"), "component_id": F.lit(1)})
    docs = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert sorted(r["text"] or "" for r in docs.collect()) == sorted({t or "" for _, t in rows})
    docs = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "row_key", "component_id"] and docs.where("row_key != 'mine'").isEmpty()
    left = Counter((r["doc_id"], (r["text"] or "").removesuffix(" x")) for r in docs.collect())
    assert left == Counter([(1, story), (None, other), (3, "short one"), (4, prose(62, 200)), (5, prose(63, 300)), (6, "")])


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    def plain(text):
        words = [w for w in (text or "").encode().lower().split()]
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(len(words) - 2, 1))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    for large in (simhash.LARGE_BUCKET, 1):
        monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
        got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
        assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_large_buckets_link_like_small_ones():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 2)).astype(np.uint64)
    prints = np.unique(np.uint64(0x1234567890ABCDEF) ^ np.bitwise_or.reduce(flips * rng.integers(0, 2, flips.shape).astype(np.uint64), axis=1))
    members, roots = simhash.bucket_links(prints, 2)
    assert set(members) | {roots[0]} == set(prints) and len(members) == len(prints) - 1 and len(set(roots)) == 1


def test_suffixes_are_sorted():
    rng = random.Random(5)
    for _ in range(100):
        data = bytes(rng.choices(b"abc", k=rng.randint(1, 50)))
        got = suffix_array(np.frombuffer(data, np.uint8), 1000)
        assert got.tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])


@pytest.mark.parametrize("large_group", [4000, 1])
def test_repeats_match_counting_all_windows(docs, texts, monkeypatch, large_group):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    length = 64
    data = [(t or "").encode() for t in texts]
    starts = Counter(b[k:k + length] for b in data for k in range(len(b) - length + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length=length, gram=24).collect()}
    for i, b in enumerate(data):
        gone, end = np.zeros(len(b) + 2, bool), 0
        for k in range(len(b) - length + 1):
            if starts[b[k:k + length]] > 1:
                gone[1 + max(k, end):1 + k + length] = True
                end = k + length
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[1:-1]])
        assert (got[i]["kept"], got[i]["n_spans"]) == (kept, int((np.diff(gone.astype(int)) > 0).sum()))


def test_token_ids_equal_the_tokenizers(texts):
    tokenizer = text_tokenizer(word_tokenizer())
    odd = ["I'LL we've", "a\x1cb \x85 c\xa0d", "ΟΔΟΣ İstanbul", "12.5 3,4-x_y `a` {b} 　 z", "café ...,!?"]
    for text, ids in zip(texts + odd, tokenizer.encode(pa.array(texts + odd, pa.string()))):
        assert ids.tolist() == tokenizer.words.tokenizer.encode(text or "", add_special_tokens=False).ids


def check_places(rows, capacity):
    held = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_packing_places_every_token(docs, texts):
    rows = pack_documents(docs, word_tokenizer(), 256).collect()
    used = check_places(rows, 256)
    tokenizer = text_tokenizer(word_tokenizer())
    sizes = [len(ids) + 1 for ids in tokenizer.encode(pa.array(texts, pa.string()))]
    assert Counter({i: n for i, n in enumerate(sizes)}) == sum((Counter({r["doc_id"]: r["length"]}) for r in rows), Counter())
    assert used <= math.ceil(sum(sizes) / 256) * 1.05 + 1


def test_packing_beats_best_fit_on_hard_lengths(spark):
    # Made-up lengths: threes that exactly fill a sequence, which best fit finds only by luck.
    rng = np.random.default_rng(5)
    sides = rng.integers(520, 900, (2, 400))
    lengths = np.concatenate([*sides, 2048 - sides.sum(axis=0)])
    bins = np.full(len(lengths), -1)
    alone = best_fit(np.argsort(-lengths, kind="stable"), lengths, 2048, bins, {}, 0)
    pieces = spark.createDataFrame([(n, 0, int(length)) for n, length in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pack_pieces(pieces).collect()
    filled = {}
    for row in rows:
        filled[row["sequence_id"]] = filled.get(row["sequence_id"], 0) + row["length"]
    assert sorted(row["doc_id"] for row in rows) == list(range(len(lengths))) and max(filled.values()) <= 2048
    assert len(filled) - 400 < (alone - 400) / 2


def test_packing_over_several_levels(spark):
    rng = random.Random(8)
    pieces = spark.createDataFrame([(i, 0, 0, rng.randint(1, 100), 0) for i in range(3000)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = pack_pieces(pieces, 100, bucket_pieces=400).collect()
    assert len(rows) == 3000
    assert check_places(rows, 100) <= 1.03 * sum(r["length"] for r in rows) / 100


def test_passages_are_found_after_edits(spark, benchmark):
    passage = prose(4, 60).split()
    edited = [w if k % 8 else "changed" for k, w in enumerate(passage)]
    rows = [(1, "intro " + " ".join(passage)), (2, "intro " + " ".join(edited) + " outro"), (3, prose(50, 400)),
            (4, None), (5, ""), (6, " ".join(passage[:15])), (7, " ".join(passage[:5])),
            (8, "intro " + " ".join("changed" if k % 10 in (0, 3, 6) else w for k, w in enumerate(passage))),
            (9, "intro " + " ".join(passage[30:43]) + " outro")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words in (2_000_000, 40):
        got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_passages(docs, benchmark, pass_words=words).collect()}
        assert set(got) == {(1, 1), (2, 1), (6, 1), (8, 1), (9, 1)} and got[1, 1] == 1.0 > got[2, 1] > got[8, 1]


def test_article_of_a_page():
    page = """<html><head><title>T</title></head><body><header class=top><h1>Site</h1></header><div id="wrap">
      <div class="content"><h2>Title</h2><p>One &amp;  two<p>Three<br>four<ul><li>a<li>b</ul></div>
      <div class="sidebar">x</div><div class="comments"><p>first!</div></div><form>q</form><script>"</p>"</script>"""
    tree, found = read_page(page)
    assert article_text(found, article_path(folded(tree))) == "Title\nOne & two\nThree four\na\nb"


def test_named_elements_around_the_article_stay(spark):
    story = "<h1>Title</h1><p>" + prose(70, 60) + "</p>"
    junk = '<div class="widget">Latest</div><div class="comments"><article>me too</article></div>'
    pages = [f'<div class="page has-sidebar"><article>{story}</article>{junk}</div>',
             f'<div class="elementor-widget elementor-7">{story}</div>{junk}',
             f'<div id="content" class="post share-enabled">{story}</div>{junk}',
             f'<form id="aspnetForm"><div>{story}</div>{junk}</form>',
             f'<main><div class="widget-area">{story}</div></main>{junk}',
             f'<article>{story}</article><div class="comments"><p>{prose(71, 150)}</p></div>']
    rows = [(10 * k + n, f"http://h{k}.example/{n}", f"<html><body><nav>Menu</nav>{page}</body></html>")
            for k, page in enumerate(pages) for n in range(3)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {r[0]: "Title\n" + prose(70, 60) for r in rows}


def test_template_texts_and_several_templates_of_a_host(spark):
    def page(n, article):
        notice = "<p>All rights reserved by the makers of this site.</p>"
        menu = "<div>Start</div><div>Contact</div>"
        if n % 3:
            return f"<body>{menu}<article><p>{article}</p>{notice}</article></body>"
        return f"<body>{menu}<article><p>Read {n}</p></article><div><p>{article}</p><p>{article[::-1]}</p>{notice}</div></body>"

    rows = [(n, f"http://two.example/{n}", page(n, prose(80 + n, 50))) for n in range(24)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in got:
        article = prose(80 + r["page_id"], 50)
        lines = r["text"].split("\n")
        assert [x for x in lines if not x.startswith("Read ")] == ([article] if r["page_id"] % 3 else [article, article[::-1]])


@pytest.mark.parametrize("count", [2, 3, 20])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_headings_that_all_articles_share_stay(spark, count, tag):
    menu = "<div>Start</div>" if count > 2 else ""  # two pages are too few to know an unnamed menu

    def page(n):
        return (f"<body><nav>Menu</nav>{menu}<{tag}><h1>Recipe</h1><p>{prose(200 + n, 40)}</p><h2>Ingredients</h2>"
                f"<ul><li>Salt</li><li>{prose(300 + n, 5)}</li></ul><h2>Method</h2><p>{prose(400 + n, 40)}</p></{tag}>"
                "<footer>Imprint</footer></body>")

    rows = [(n, f"http://cook.example/{n}", page(n), "kept") for n in range(count)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        n: "\n".join(["Recipe", prose(200 + n, 40), "Ingredients", "Salt", prose(300 + n, 5), "Method", prose(400 + n, 40)])
        for n in range(count)}


def test_pages_without_html_or_url(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.b/", ""), (3, "no url", "<article>x</article>"),
                                   (4, "http://a.b/", "plain &lt;text")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: "", 2: "", 3: "x", 4: "plain <text"}


def test_url_model_judges_hosts_it_has_not_seen(spark):
    """The model's training list has none of these hosts."""
    unwanted = ("viagra-express.com best-online-poker.com hot-xxx-cams.com free-porn-movies.net instant-payday-loan.com casino-royal-bonus.com "
                "replica-rolex-shop.com keygen-download.net buy-backlinks-seo.net lottery-prize-claim.com").split()
    ordinary = ("elpais.com lemonde.fr spiegel.de bbc.co.uk nature.com wikipedia.org nytimes.com stanford.edu python.org who.int").split()
    pages = spark.createDataFrame([(h, f"https://{h}/") for h in unwanted + ordinary], "page_id string, url string")
    blocked = {r["page_id"] for r in filter_urls(pages, []).where("verdict = 'block'").collect()}
    assert len(blocked & set(unwanted)) >= 8 and not blocked & set(ordinary)
    assert filter_urls(pages.limit(0), []).collect() == []


def test_url_rules(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "a.org", "/x")]
    urls = ["http://b.A.org/x/1?q", "http://a.org/y#t", "http://xorg/x", None, "a.org/x", "http://a.org",
            "http://free-casino.example/slots", "http://www.river.example/history"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in filter_urls(pages, rules).collect()}
    assert [got[k]["rule"] for k in range(6)] == ["a.org/x", "org/", None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[3]["host"], got[4]["path"]) == ("b.a.org", "/x/1", "", "")
    assert [got[k]["verdict"] for k in (0, 1, 3, 6, 7)] == ["block", "allow", "allow", "block", "allow"]


def test_models_learn_from_labels(spark):
    rude = ["grumblefink", "snorkwaddle"]
    rows = [(i, prose(i, 80) + (" " + rude[i % 2] + " " + prose(i, 9) if i % 4 == 0 else ""),
             "aa" if i % 3 else "bb", None) for i in range(600)]
    rows = [(i, t if lang == "aa" else t.translate(str.maketrans("aeiou", "ouyae")), lang, s) for i, t, lang, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    got = toxicity_scores(docs, labels, learn_from=hash_fold("doc_id", 4) != 2).join(labels, "doc_id")
    assert got.where((hash_fold("doc_id", 4) == 2) & (F.col("predicted") != F.col("toxic"))).count() <= 5
    found = identify_languages(docs, learn_from=hash_fold("doc_id", 3) != 1).join(docs, "doc_id")
    assert found.where("lang_pred != lang").count() == 0


def test_more_than_64_languages(spark):
    """Each made-up language has words of its own."""
    words = {f"l{k:03}": ["".join(random.Random(f"{k} {n}").choices("abcdefghijklmnopqrstuvwxyz", k=7)) for n in range(20)]
             for k in range(130)}
    rows = [(130 * n + k, prose(130 * n + k, 40, own), name)
            for n in range(3) for k, (name, own) in enumerate(words.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_from=F.col("doc_id") < 260).join(docs, "doc_id")
    assert found.count() == len(rows) and found.where("lang_pred != lang").count() == 0


def test_odd_rows_get_scores(spark, docs, labels, texts):
    for scores in (toxicity_scores(docs, labels), quality_scores(docs, labels), identify_languages(docs)):
        assert scores.count() == len(texts) and scores.where("score < 0 or score > 1 or score is null").count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs).collect()} == {"und"}


def test_empty_tables(docs, labels, benchmark):
    none = docs.limit(0)
    for result in (exact_duplicates(none), simhash.near_duplicates(none), repeats.remove_repeats(none),
                   pack_documents(none, word_tokenizer()), find_passages(none, benchmark), find_passages(docs, benchmark.limit(0)),
                   toxicity_scores(none, labels), quality_scores(none, labels.limit(0)), identify_languages(none)):
        assert result.count() == 0
    assert toxicity_scores(docs, labels.limit(0)).count() == docs.count()
