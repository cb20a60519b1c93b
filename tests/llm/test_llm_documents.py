"""Quality rules, near copies, benchmark passages, tokens, shards, secrets and archives on small tables that the tests build."""

import os
import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import bpe, decontamination, near_dedup, quality, secret_scan, sharding, warc

WORDS = [f"w{i}" for i in range(500)]


def test_text_measures(documents):
    rows = [(1, "a b c\n a b c x\n a b c"), (2, None), (3, ""), (4, " \t\n"), (5, "a#b $\nq\nq\n\n"), (6, "é" * 9 + " " + "z " * 5000)]
    counts = {r.row.doc_id: tuple(r)[1:] for r in quality.measure(documents(rows)).collect()}
    assert counts == {
        1: (10, 10, 0, 3, 0, 9), 2: (0,) * 6, 3: (0,) * 6, 4: (0,) * 6, 5: (4, 6, 2, 3, 1, 0), 6: (5001, 5009, 0, 1, 0, 5000),
    }


def test_habits_of_hosts(spark):
    """Of two hosts that break a rule often, only the one with many documents is judged by that."""
    text = " ".join(WORDS[:100])
    marked = text + " #" * 20
    rows = [("good", text)] * 200 + [("bad", marked)] * 40 + [("bad", text)] * 10 + [("tiny", marked)] + [(None, marked)] + [("good", "short")]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id bigint, text string, source string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {(r.source, r["count"]) for r in kept.groupBy("source").count().collect()} >= {("good", 200), ("bad", 10), (None, 1)}


def test_bad_documents_spread_over_hosts(spark):
    """Every host has a few texts full of symbols: they go, and texts with some symbols stay."""
    marked = lambda n: " ".join(word + "#" * (i < n) for i, word in enumerate(WORDS[:100]))
    rows = [(f"host{i % 10}", 30 if i < 10 else 15 if i < 20 else 0) for i in range(200)] + [(None, 30), (None, 15)]
    docs = spark.createDataFrame([(n, marked(n), h) for h, n in rows], "doc_id bigint, text string, source string")
    kept = quality.keep_good_documents(docs).groupBy("doc_id").count().collect()
    assert {tuple(r) for r in kept} == {(0, 180), (15, 11)}


def test_small_hosts_are_judged_like_large_ones(spark):
    """The same documents, a tenth of them with some symbols, from five hosts or each from a host of its own."""
    text = " ".join(WORDS[:100])
    marked = text.replace(" ", "# ", 15)
    for hosts in (5, 1000):
        rows = [(i, marked if i % 10 == 0 else text, f"host{i // 10 % hosts if hosts == 5 else i}") for i in range(1000)]
        assert quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).count() == 1000


def test_size_of_a_host_does_not_excuse_it(spark):
    """Hosts of any share of the documents lose those with some symbols if they have many such documents."""
    text = " ".join(WORDS[100:200])
    marked = text.replace(" ", "# ", 15)

    def kept(**hosts):
        rows = [(h, marked if i < bad else text) for h, (bad, size) in hosts.items() for i in range(size)]
        docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id bigint, text string, source string")
        return {r.source: r["count"] for r in quality.keep_good_documents(docs).groupBy("source").count().collect()}

    others = {f"host{i}": (15, 100) for i in range(4)}
    for size in (100, 200, 800):
        assert kept(large=(size * 55 // 100, size), **others) == {"large": size * 45 // 100, **dict.fromkeys(others, 100)}
    assert kept(only=(55, 100)) == {"only": 45}
    assert kept(only=(100, 100)) == {}
    assert kept(only=(5, 100)) == {"only": 100}


def test_near_copies_equal_brute_force(documents):
    pick = random.Random(3)
    base = [pick.choices(WORDS, k=200) for _ in range(4)]
    texts = []
    for n in range(90):
        words = list(base[n % 4])
        for _ in range(pick.randrange(0, 14)):
            words[pick.randrange(200)] = pick.choice(WORDS)
        texts.append(" ".join(words))
    texts += [texts[0].upper(), None, "", "a b", "A  b", "c"]
    rows = list(enumerate(texts, 1))
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.group_documents(documents(rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_stays_of_each_group(documents):
    """Also where rows repeat, near copies or different texts share an id, or no row has one."""
    text = lambda n: " ".join(WORDS[n : n + 80])
    rows = [(1, text(0))] * 3 + [(2, text(100)), (2, text(100) + " end"), (2, text(200))] + [(None, text(300)), (None, text(300) + " end")]
    rows += [(None, text(400))] * 2 + [(3, text(0)), (None, text(200)), (4, ""), (5, ""), (5, "")]
    docs = documents(rows)
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0), r.text.removesuffix(" end")) for r in kept.collect())
    assert got == sorted([(1, text(0)), (2, text(100)), (2, text(200)), (0, text(300)), (0, text(400)), (4, ""), (5, "")])


def test_benchmark_passages(spark, documents, monkeypatch):
    item = " ".join(WORDS[:12])
    items = spark.createDataFrame([(1, item), (2, "Short; item"), (None, "x " * 9), (4, None), (5, "")], "item_id bigint, text string")
    rows = [(1, f"Before {item.upper()}, after"), (2, "short ITEM"), (3, " ".join(WORDS[:9])), (4, None), (5, "é short item é")]
    want = {1: (14, 12, [1], "Before , after"), 2: (2, 2, [2], ""), 3: (9, 0, [], None), 4: (0, 0, [], None), 5: (4, 2, [2], "é  é")}
    for words in (250_000, 14):  # 14: several passes
        monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (words,))
        got = decontamination.find_passages(documents(rows), items).collect()
        assert {r.row.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), r["items"], r.cleaned) for r in got} == want
    left = decontamination.remove_passages(documents(rows), items).collect()
    assert {r.doc_id for r in left} == {3, 4, 5}


def test_tokens_equal_the_tokenizers_library(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD's 12 cafés", None, "", "ΟΔΟΣ İ 　 don't", "a" * 3000, "<|endoftext|> mid <|startoftext|>", "🙂🙂 \x00"]
    library = Tokenizer.from_file(file)
    want = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    got = bpe.encode_documents(documents(list(enumerate(texts))), file).collect()
    assert {r.row.doc_id: r.ids for r in got} == want
    assert {r.row.doc_id: r.decoded for r in got} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_shards_move_only_into_what_grew(spark, documents):
    tree = {"east": {"a": {0: 1.0, 1: 3.0}}, "west": {"b": {2: 2.0}, "c": {3: 2.0, 4: 0.0}}}
    heavier = {**tree, "west": {**tree["west"], "b": {2: 6.0}}}
    keys = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new"))
    sizes = {r.old: r["count"] for r in keys.groupBy("old").count().collect()}
    assert all(abs(sizes[shard] / 20_000 - share) < 0.02 for shard, share in {0: 1 / 8, 1: 3 / 8, 2: 2 / 8, 3: 2 / 8}.items()) and 4 not in sizes
    assert keys.where("old in (0, 1) and new in (0, 1) and old != new").count() == 0
    assert keys.where("old = 2 and new != 2").count() == 0
    rows = documents([(i % 40 or None, "t" * (i % 7)) for i in range(300)])
    placed = sharding.assign_shards(rows, sharding.even_tree(8), sharding.with_new_region(sharding.even_tree(8), 8)).collect()
    assert all(r.shard == r.grown_shard or r.grown_shard == 8 for r in placed)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_secrets(documents):
    """All credentials are made up for the test."""
    noise = "kR7vQ2mZx9LpT4wYbN8sHd3F"
    prose = " ".join(f"{a}{b}ing" for a in ("hand", "over", "under", "stand") for b in ("look", "stand", "go", "read"))
    letters = secret_scan.ALPHABET[:62]
    known = [(i, f'{prose} token = "{"".join(random.Random(i).choices(letters, k=60))}"') for i in range(200, 500)]
    rows = known + [(100, f"é secret=abc token=token: abcdefgh {noise} understandinglyoverlooking"), (101, None), (102, ""), (103, "AKIA" + "B" * 15 + " AKIA" + "B" * 16)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(documents(rows)).collect()}
    start = rows[-4][1].index(noise)
    assert got[100] == [("random", start, start + len(noise))]
    assert got[101] == got[102] == [] and got[103] == [("access", 20, 40)]
    assert all([s[0] for s in got[i]] == ["assign"] for i, _ in known)


def test_random_strings_score_above_identifiers(spark, documents):
    """Held-out accuracy on strings that the models have not seen, made up for the test."""
    pick = random.Random(5)
    letters = secret_scan.ALPHABET[:62]
    random_ = lambda: "".join(pick.choices(letters, k=24))
    name = lambda: "".join(pick.choices(["read", "table", "count", "user", "_", "name", "value", "list", "for", "each"], k=6))
    docs = documents([(i, " ".join(name() for _ in range(30))) for i in range(50)])
    ratios = secret_scan.fit(docs, spark.createDataFrame([(random_(),) for _ in range(400)], "value string"))
    held_out = spark.createDataFrame([(random_(), True) for _ in range(200)] + [(name(), False) for _ in range(200)], "value string, secret boolean")
    right = held_out.where((secret_scan.randomness(F.col("value"), ratios) > secret_scan.MIN_RATIO) == F.col("secret")).count()
    assert right >= 390


def test_archives_round_trip(spark, scratch, monkeypatch):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/b c", long), (1, "http://a/\r\nX: y", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, scratch + "/archives")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in warc.read_records(index, scratch + "/archives").collect()}
    size = len(long.encode())
    revisit = ("revisit", 1, size, None)
    assert got == {1: ("response", None, size, long), 2: revisit, 3: revisit, None: revisit, 4: ("response", None, 5, "short"), 5: ("response", None, 5, "short"), 6: ("response", None, 0, b"")}
    assert warc.read_records(index.where("page_id = 4"), scratch + "/archives").count() == 1
    assert [r[1:3] for r in warc.ranges([("a", 0, 10), ("a", 10, 5), ("a", 1 << 20, 5), ("b", 0, 3)])] == [(0, 15), (1 << 20, 5), (0, 3)]


def test_empty_tables(spark, documents):
    none = documents([(1, "a")]).where("false")
    assert quality.keep_good_documents(none).count() == 0
    assert near_dedup.group_documents(none).count() == 0
    assert decontamination.find_passages(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert sharding.assign_shards(none, sharding.even_tree(4), sharding.even_tree(4)).count() == 0
