import re
from collections import Counter

import numpy as np
import xxhash

from meterflow.llm import order_minhash


def chained(*values, seed=42):
    """The hash that Spark gives to several values, each seeded with the hash of those before."""
    for value in values:
        data = value.encode() if isinstance(value, str) else value
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def signature(text):
    """The fingerprint as the definition says: slot by slot, over all numbered k-mers."""
    words = re.findall(r"[^\x00-\x20]{1,16}", text or "")
    place_bits = order_minhash.PLACE_BITS
    seen, slots = Counter(), {}
    for place in range(max(len(words) - 1, min(len(words), 1))):
        kind = chained(*words[place : place + 2]) >> place_bits << place_bits
        rank = chained(kind.to_bytes(8, "little"), seen[kind].to_bytes(4, "little")) >> place_bits << place_bits
        seen[kind] += 1
        slots.setdefault(rank >> 58, []).append((rank, place))
    out = set()
    for slot, members in slots.items():
        in_order = sorted(sorted(members)[:2], key=lambda m: m[1])
        numbers = [(rank >> place_bits + 1) & (1 << 63 - place_bits) - 1 for rank, _ in in_order]
        out.add(slot << 26 | chained(*[n.to_bytes(8, "little") for n in numbers]) >> 38)
    return out


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = df.select("i", order_minhash.fingerprint("text").alias("f"), order_minhash.as_text("f")).collect()
    return [r["f"] for r in sorted(rows)]


def test_equals_the_definition(spark):
    draw = np.random.default_rng(3)
    vocabulary = ["a", "bb", "ccc", "straße", "日本語", "x" * 40]
    texts = [" ".join(draw.choice(vocabulary, n)) for n in (1, 2, 3, 10, 500, 20000)]
    texts += ["", None, " \n\t ", "one", "a a a a", "a a a a a", " ".join(map(str, range(5000)))]
    found = prints(spark, texts)
    assert [set(f) for f in found] == [signature(t) for t in texts]
    assert all(len(f) == len(set(f)) for f in found)


def test_likeness_follows_edits_and_order(spark):
    words = [f"word{i}" for i in range(3000)]
    halves = words[1500:] + words[:1500]
    shuffled = np.random.default_rng(0).permutation(np.array(words).reshape(-1, 10)).ravel().tolist()
    others = {"same": words, "one word less": words[:700] + words[701:], "half as long": words[:1500], "halves swapped": halves, "passages shuffled": shuffled, "unlike": [w + "x" for w in words]}
    rows = [(name, " ".join(words), " ".join(other), -1.0) for name, other in others.items()]
    pairs = spark.createDataFrame([*rows, ("both empty", None, "", 0.0), ("one empty", "a", "", 0.0)], "name string, a string, b string, likeness double")
    near = {r["row"]["name"]: r["likeness"] for r in order_minhash.compare_texts(pairs, "a", "b").collect()}
    assert near["same"] == near["both empty"] == 1 and near["unlike"] == near["one empty"] == 0
    assert near["one word less"] > 0.9 > near["halves swapped"] > 0.3
    # Nine in ten k-mers remain, but only half of all pairs of them keep their order: 0.4, give or take 0.06 for each deviation.
    assert 0.1 < near["half as long"] < 0.5 and 0.2 < near["passages shuffled"] < 0.6
    assert order_minhash.compare_texts(pairs.limit(0), "a", "b").collect() == []
