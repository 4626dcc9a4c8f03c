"""Each operator against a plain Python version on small rows built here.

The texts are made up for the tests: random words, with copies, near copies,
repeated lines, nulls, empty texts and a very long text among them. Tables
carry extra columns whose names clash with those that the operators use."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.llm import compression_classifier, decontamination, domain_scores, line_dedup, packing
from panelstats.llm import quality_rules, similarity_join, token_table, url_filter, warc
from panelstats.llm.components import connected_components
from panelstats.sources.storage import run_folder

SCHEMA = "doc_id long, text string, n int, hash string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    draw = random.Random(5)
    stock = [f"{a}{b}" for a in ("ta", "Über", "ñi", "lo", "ser") for b in ("ka", "", "mo.", "ÉL", "x1", "-y")]
    line = lambda n: " ".join(draw.choices(stock, k=n))
    texts = ["\n".join(line(draw.randint(1, 40)) for _ in range(draw.randint(1, 8))) for _ in range(60)]
    for text in texts[:15]:  # near copies: one word replaced
        words = text.split(" ")
        words[draw.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    return [*texts, *texts[:5], None, "", " \t\n", "one", "a\x0bb\xa0c  d  e", line(30_000), "same line here\n" * 40]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


@pytest.fixture(scope="module")
def ids(vocabulary) -> list[list[int]]:
    from tokenizers import Tokenizer

    known = Tokenizer.from_buffer(vocabulary)
    return [known.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_table_round_trip(spark, docs, no_docs, vocabulary, ids):
    path = run_folder(spark, "test_tokens")
    token_table.write_tokens(docs, path, vocabulary, end_id=2, shards=4)
    table = token_table.read_tokens(spark, path)
    start = 0
    for row, sums, want in zip(table.orderBy("doc_id").collect(), token_table.checksum_tokens(table).orderBy("doc_id").collect(), ids):
        assert row["tokens"] == want + [2] and row["start"] == sums["start"] == start
        assert sums["ids_crc32"] == _crc(want + [2])
        start += len(want) + 1
    token_table.write_tokens(no_docs, f"{path}_empty", vocabulary, end_id=2)
    assert token_table.read_tokens(spark, f"{path}_empty").count() == 0


def test_packing_places_every_token_once(docs, no_docs, vocabulary, ids):
    pieces = packing.pack_documents(docs, vocabulary, end_id=0, capacity=512).orderBy("doc_id", "piece").collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, want in enumerate(ids):
        want, at = want + [0], 0
        for number, p in enumerate(of_doc[doc]):
            assert (p["piece"], p["start"]) == (number, at) and (p["length"] == 512 or not number)
            assert p["ids_crc32"] == _crc(want[at : at + p["length"]])
            at += p["length"]
        assert at == len(want)
    for places in of_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(no_docs, vocabulary, end_id=0).count() == 0


def test_packing_plan_is_near_the_lower_bound():
    counts = np.bincount(np.minimum(np.random.default_rng(1).lognormal(5, 1, 20_000).astype(int) + 1, 1024), minlength=1025)
    plan = packing.plan_sequences(counts, 1024)
    held = Counter()
    for times, combination in plan:
        assert sum(combination) <= 1024
        for length in combination:
            held[length] += times
    assert held == Counter({k: n for k, n in enumerate(counts.tolist()) if n})
    assert sum(times for times, _ in plan) <= 1.01 * (counts @ np.arange(1025)) / 1024 + 1


@pytest.mark.parametrize("pieces, best", [
    ({1000: 12_000, 700: 12_000, 340: 12_000}, 12_000),  # one of each leaves 8 tokens free
    ({1000: 5000, 700: 12_000, 340: 9000}, 8583),
])
def test_packing_plan_of_few_lengths(pieces, best):
    """`best` is the optimum of the linear program, or a lower bound from its dual."""
    counts = np.zeros(2049, np.int64)
    counts[list(pieces)] = list(pieces.values())
    plan = packing.plan_sequences(counts, 2048)
    held = Counter()
    for times, combination in plan:
        assert sum(combination) <= 2048
        held.update({k: n * times for k, n in Counter(combination).items()})
    assert held == pieces
    assert best <= sum(times for times, _ in plan) <= 1.002 * best


def test_text_statistics(docs):
    for row in quality_rules.text_statistics(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often, inside = Counter(windows), set()
        for i, w in enumerate(windows):
            inside |= {i, i + 1, i + 2} if often[w] > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row[c] for c in quality_rules.STATISTICS[:5]) == want


def test_rules_learn_to_reject_symbols(spark, no_docs):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    rows = [(i, "\n".join(" ".join(word() + "*&$" * (i % 10 == 0) for _ in range(30)) for _ in range(3)), 0, "", "") for i in range(400)]
    judged = quality_rules.judge(spark.createDataFrame(rows + [(400, None, 0, "", "")], SCHEMA)).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {*range(0, 400, 10), 400}
    assert quality_rules.judge(no_docs).count() == 0


def test_contamination(spark, docs, no_docs):
    long_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", TEXTS[3].translate(ASCII_LOWER))
    items = [(1, " ".join(long_words[:14])), (2, "ONE"), (3, None), (4, "!?"), (10, "one"), (5, "never seen words"), (6, TEXTS[7])]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    windows = defaultdict(set)
    for item, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for row in decontamination.find_contamination(docs, benchmark).collect():
        words, hit, found = find(TEXTS[row["doc_id"]]), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(words), len(hit), sorted(found), bool(hit))
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/")]
    index = url_filter.publish_rules(spark, [url_filter.UrlRule(*r) for r in rules])
    cases = [
        ("https://EXAMPLE.com/en/a?x", "example.com", "/en/a", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net#/x", "a.net", "", None, "allow"),
        ("http://a.net/#x", "a.net", "/", "net/", "block"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, index).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases]
    empty = url_filter.publish_rules(spark, [])
    assert {r["verdict"] for r in url_filter.judge_urls(pages, empty, "block").collect()} == {"block"}


def _model(texts: list[str], characters: int, scale: float = 1.0):
    """The loss of a text's tokens under an n-gram model of `texts`, counted in plain Python."""
    order = domain_scores.ORDER
    grams = lambda text: [text[i : i + order] for i in range(len(text) - order + 1)]
    padded = lambda text: "\n" * (order - 1) + text.translate(ASCII_LOWER) + "\n"
    seen, before = Counter(), Counter()
    for gram in (g for t in texts for g in grams(padded(t))):
        for k in range(1, order + 1):
            seen[gram[-k:]] += scale
            before[gram[-k:-1]] += scale

    def loss(text: str) -> float:
        out = []
        for gram in grams(padded(text)):
            chance = 1 / characters
            for k in range(1, order + 1):
                chance = (seen[gram[-k:]] + 5 * chance) / (before[gram[-k:-1]] + 5)
            out.append(-np.log(chance))
        return np.mean(out)

    return loss


def test_domain_scores(docs, no_docs, monkeypatch):
    monkeypatch.setattr(domain_scores, "SLICE_TOKENS", 50_000)
    target = docs.where("doc_id < 20").select("doc_id")
    scored = domain_scores.score_documents(docs, target).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in scored] == [len(t or "") + 1 for t in TEXTS]
    assert np.mean([r["score"] for r in scored[:20]]) > np.mean([r["score"] for r in scored[20:60]])
    assert domain_scores.score_documents(no_docs, target).count() == 0
    texts = [t or "" for t in TEXTS]
    characters = len(set("\n".join(texts).translate(ASCII_LOWER)))
    tokens = lambda some: sum(len(t) + 1 for t in some)
    near, far = _model(texts[:20], characters), _model(texts, characters, tokens(texts[:20]) / tokens(texts))
    for row, text in zip(scored, texts):
        assert (row["target_loss"], row["background_loss"]) == pytest.approx((near(text), far(text)))


def test_domain_scores_tell_rare_scripts_apart(spark):
    """Made-up texts: most are Latin, few are in two other scripts, and one of these is the target."""
    draw = random.Random(3)
    text = lambda letters: "".join(draw.choices(letters, k=200))
    latin = "".join(map(chr, [*range(97, 123), *range(0xE0, 0x100)]))
    rows = [(i, text(latin if i < 200 else "жзийклмн" if i % 2 else "的一是不了人我在"), 0, "", "") for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in domain_scores.score_documents(docs, docs.where("doc_id in (201, 203, 205, 207)")).collect()}
    assert min(scores[i] for i in range(209, 240, 2)) > max(scores[i] for i in range(200, 240, 2))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_similarity_groups(docs, size, percent):
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and 100 * len(left & right) >= percent * len(left | right) and right:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = similarity_join.group_similar(docs, size, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_similarity_of_nothing(no_docs):
    assert similarity_join.group_similar(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def test_classifier_on_held_out_texts(spark, no_docs):
    draw = random.Random(2)
    good, bad = ([("".join(draw.choices(letters, k=5))) for _ in range(80)] for letters in ("abcde", "vwxyz"))
    rows = [(i, " ".join(draw.choices(good if i % 3 else bad, k=60)), 0, "", "") for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None, 0, "", ""), (601, "", 0, "", "")], SCHEMA)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("good"))
    model = compression_classifier.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in compression_classifier.score(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert scores[600] == scores[601] and 0 <= scores[600] <= 1
    unlabelled = compression_classifier.train(docs, labels.limit(0))
    assert {r["score"] for r in compression_classifier.score(docs, unlabelled).collect()} == {0.5}
    assert compression_classifier.score(no_docs, model).count() == 0


def test_repeated_lines(docs, no_docs):
    first, same, places, whole, shorter, drop = {}, defaultdict(list), set(), set(), set(), set()
    lines = [(d, i, tuple(WORD.findall(x))) for d, t in enumerate(TEXTS) for i, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    for doc, number, words in lines:
        if first.setdefault(words, (doc, number)) == (doc, number) and len(words) >= 10:
            forms = [words[:k] + words[k + 1 :] for k in range(len(words))]
            if places & set(enumerate(forms)) or whole & set(forms) or words in shorter:
                drop.add(words)
            places |= set(enumerate(forms))
            shorter |= set(forms)
            whole.add(words)
    for doc, number, words in lines:
        if words in drop or first[words] != (doc, number):
            same[doc].append(number)
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "repeated_lines"]
    for row in cleaned.collect():
        text, gone = TEXTS[row["doc_id"]], same.get(row["doc_id"])
        assert row["repeated_lines"] == gone
        assert row["text"] == (text if gone is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_repeated_lines_of_one_word(spark):
    """Made-up texts: a short line, and a passage in a script without spaces."""
    passage = "今天天气很好我们一起去公园散步吧"
    rows = [(1, f"Menu\n{passage}", 0, "", ""), (2, f"Menu\n\n{passage}\nnew", 0, "", ""), (3, "Read more\nRead more", 0, "", "")]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["text"] for r in cleaned] == [rows[0][1], "\nnew", "Read more"]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/", "x" * 5000), (9, None, "x" * 5000), (-4, "u v", "x" * 5000), (5, "", None), (6, "b", ""), (7, "c", "é\r\n\r\n" * 900)]
    rows = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string").repartition(2)
    manifest = warc.write_archives(warc.payload_chunks(rows, 1000, chunk_bytes=700), run_folder(spark, "test_archives"))
    chunks = defaultdict(list)
    for r in warc.read_archives(spark, manifest, chunk_bytes=512).collect():
        chunks[r["page_id"]].append(r)
    for page_id, _, html in pages:
        payload, found = (html or "").encode(), sorted(chunks[page_id], key=lambda r: r["chunk"])
        revisit = page_id in (3, -4)
        assert (found[-1]["record_type"], found[-1]["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert (found[-1]["payload_bytes"], found[-1]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert revisit or b"".join(r["data"] for r in found) == payload
    nothing = warc.write_archives(warc.payload_chunks(rows.limit(0), 1000), run_folder(spark, "test_archives"))
    assert warc.read_archives(spark, nothing).count() == 0
