"""Removal of repeated runs of words, strings of bytes and passages of lines, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import line_dedup, substring_dedup, suffix_dedup
from meterflow.llm.rolling import prefixes


def _made_up_texts():
    """Random words with shared passages at random places, whole copies and odd rows."""
    pick = random.Random(7)
    words = lambda n: [pick.choice(["ab", "cé", "dd", "x1", "the", "　q"]) + str(pick.randrange(40)) for _ in range(n)]
    shared = [words(60), words(36), words(34), ["same"] * 80]
    texts = []
    for _ in range(40):
        own = words(pick.randrange(0, 120))
        at = pick.randrange(len(own) + 1)
        texts.append(pick.choice([" ", "\n", "\t "]).join(own[:at] + pick.choice(shared) + own[at:]))
    return [*texts, texts[0], texts[0], None, "", " \n ", "one", "the " * 3000]


def _covered(items, size, counts):
    gone = set()
    for i in range(len(items) - size + 1):
        if counts[tuple(items[i : i + size])] > 1:
            gone.update(range(i, i + size))
    return gone


def _expected(sequences, size):
    counts = Counter(tuple(s[i : i + size]) for s in sequences for i in range(len(s) - size + 1))
    return [_covered(s, size, counts) for s in sequences]


def test_runs_of_words(documents):
    rows = [(i if i else None, text) for i, text in enumerate(_made_up_texts())]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    gone = _expected(words, 35)
    want = sorted(((i, len(w), len(g), " ".join(x for k, x in enumerate(w) if k not in g)) for (i, _), w, g in zip(rows, words, gone)), key=str)
    assert sorted(map(tuple, substring_dedup.remove_repeated_runs(documents(rows)).collect()), key=str) == want


@pytest.mark.parametrize("many, chunk", [(100, 2 << 20), (1, 3_000)])
def test_strings_of_bytes(documents, monkeypatch, many, chunk):
    monkeypatch.setattr(suffix_dedup, "MANY_CHUNKS", many)  # 1: most anchors are frequent
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", chunk)
    rows = [(i, text) for i, text in enumerate(_made_up_texts())]
    data = [(text or "").encode() for _, text in rows]
    want = []
    for (i, _), text, gone in zip(rows, data, _expected(data, 400)):
        spans = sum(k - 1 not in gone for k in gone)
        want.append((i, len(text), len(gone), spans, bytes(b for k, b in enumerate(text) if k not in gone)))
    got = suffix_dedup.remove_repeated_strings(documents(rows)).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == want


def test_suffixes_with_one_hash_but_other_bytes_are_told_apart(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "exact_between", lambda prefix, begin, end, inverse: (begin * 0).astype("uint64"))  # every hash collides
    np = suffix_dedup.np
    text = b"a" * 400 + b"b" * 400
    pieces, _ = suffix_dedup.repeated_strings(np.zeros(2, np.uint64), np.zeros(2, np.int64), np.ones(2, np.int64), text)
    assert len(pieces) == 0
    pieces, _ = suffix_dedup.repeated_strings(np.zeros(2, np.uint64), np.zeros(2, np.int64), np.ones(2, np.int64), b"a" * 800)
    assert sorted(pieces.tolist()) == [0, 1]


def _without_later_windows(rows):
    """Texts without the lines that later windows of three lines cover and first ones don't, by brute force."""
    lines, places = {i: text.split("\n") for i, text in rows}, {}
    for i in sorted(lines):
        for at in range(len(lines[i]) - 2):
            if "".join(window := lines[i][at : at + 3]).strip():
                places.setdefault(tuple(window), []).append((i, at))
    cover = lambda found: {(i, at + k) for i, at in found for k in range(3)}
    gone = cover(p for found in places.values() for p in found[1:]) - cover(found[0] for found in places.values() if len(found) > 1)
    return {i: ("\n".join(line for at, line in enumerate(own) if (i, at) not in gone), sum((i, at) in gone for at in range(len(own)))) for i, own in lines.items()}


def test_lines(documents):
    rows = [(3, "a\nb\nc\nd\nown"), (1, "x\na\nb\nc\nd"), (2, "a\nb"), (4, None), (5, ""), (6, "\n\n\n\n"), (7, "\n\n\n\n"), (8, "q\nq\nq\nq\nq"), (None, "first\nof\nall\na\nb\nc")]
    got = {r.row.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_lines(documents(rows)).collect()}
    # A missing id sorts before all others, so its lines come first.
    assert got == {
        None: ("first\nof\nall\na\nb\nc", 6, 0), 1: ("x\nb\nc\nd", 5, 1), 2: ("a\nb", 2, 0), 3: ("own", 5, 4), 4: (None, 1, 0), 5: ("", 1, 0),
        6: ("\n\n\n\n", 5, 0), 7: ("\n\n\n\n", 5, 0), 8: ("q\nq\nq", 5, 2),
    }


def test_lines_equal_brute_force(documents):
    pick = random.Random(2)
    rows = [(i, "\n".join(pick.choices(["", " ", "a", "b", "c"], k=pick.randrange(1, 30)))) for i in range(60)]
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(documents(rows)).collect()}
    assert got == _without_later_windows(rows)


def test_empty_tables(documents):
    none = documents([(1, "a")]).where("false")
    assert substring_dedup.remove_repeated_runs(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0


def colliding(length):
    """Two different texts of ``length`` letters that have one polynomial hash modulo 2**64, whatever its odd base."""
    difference = np.ones(1, np.int64)
    for k in [1, 2, 4, 8] + [16] * 6 + [32] * 2:
        factor = np.zeros(k + 1, np.int64)
        factor[[0, k]] = 1, -1
        difference = np.convolve(difference, factor)
    difference = np.pad(difference, (0, length - len(difference)))
    one = np.where(difference > 0, ord("A") + difference, ord("A"))
    return bytes(one.astype(np.uint8)).decode(), bytes((one - difference).astype(np.uint8)).decode()


def test_different_texts_with_one_hash_are_kept(documents):
    one, other = colliding(400)
    assert one != other and prefixes(np.frombuffer(one.encode(), np.uint8))[-1] == prefixes(np.frombuffer(other.encode(), np.uint8))[-1]
    found = suffix_dedup.remove_repeated_strings(documents([(1, one), (2, other)])).collect()
    assert [r["n_removed"] for r in found] == [0, 0]
    words = " ".join(f"w{i}" for i in range(34))
    one, other = colliding(200)
    found = substring_dedup.remove_repeated_runs(documents([(1, f"{words} {one}"), (2, f"{words} {other}"), (3, f"{words}  {one}")])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 35, 2: 0, 3: 35}
