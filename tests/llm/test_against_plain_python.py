"""Whole results on random texts against short plain-Python versions of the same rules.

Texts are put together at random from pieces that lie near the edges of the rules. All credentials,
addresses and numbers in them are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from canteiro.llm import disclosure, fingerprints, jaccard_join, mixing, packing, secret_scan

SPACE = "[^\x20\x09-\x0d]+"
SECRET = ["password", "PassWd", "api_key", "APIKEY", "token", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEFGH01234567", "deadbeef", "0123456789ab", "é", "😀", "\n", "_", "-", "x", "hunter22", "\t"]
PRIVATE = ["ann", "@", ".", "example", "org", "%", "+", "1", "23", "255", "256", "0.0", "007", "4111111111111111", "4111 1111", "-", " ", "(", ")", "é", "😀", "\n", "+1 555 010 0199", "10.0.0.1", "b@c.de", "_", "\x1f", ","]


def texts(pieces, n, seed):
    rng = random.Random(seed)
    return [None, "", " \n", *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(n))]


def landed(spark, folder, values, sources=("a", "b", None)):
    """A folder of landed tables with these texts; ids are spread and in no order."""
    rows = [(i * 7 % 1009, t, sources[i % len(sources)]) for i, t in enumerate(values)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return {r[0]: r for r in rows}


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_secrets(spark, tmp_path):
    rows = landed(spark, tmp_path, texts(SECRET, 600, 1))
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = secret_scan.secrets_per_document(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][1] or ""
        spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")], text
        assert r.base_sha256 == digest(sorted(spans, key=lambda s: s[1])), text


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def test_personal_data(spark, tmp_path):
    rows = landed(spark, tmp_path, texts(PRIVATE, 900, 2))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    found = disclosure.personal_data_per_document(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    total = defaultdict(int)
    for r in found:
        text = rows[r.doc_id][1] or ""
        spans = []
        for kind, (pattern, keep) in rules.items():
            spans += [(kind, *m.span()) for m in re.finditer(pattern, text) if keep(m[0], re.sub("[^0-9]", "", m[0]))]
        for kind in rules:
            assert r[f"n_{kind}"] == sum(s[0] == kind for s in spans), (kind, text)
            total[kind] += r[f"n_{kind}"]
        assert r.base_sha256 == digest(spans), text
    assert all(total[kind] > 5 for kind in rules)


def test_very_long_runs_take_linear_time(spark, tmp_path):
    landed(spark, tmp_path, ["a" * 3_000_000 + " x@y.z", "1" * 3_000_000 + " 10.0.0.1"])
    found = {r.doc_id: (r.n_email, r.n_ip) for r in disclosure.personal_data_per_document(spark, str(tmp_path)).collect()}
    assert found == {0: (1, 0), 7: (0, 1)}


def test_similar_documents(spark, tmp_path):
    rng = random.Random(3)
    values = [None, "", "\t", "one", "ONE", "one two three four", "one two three four five"]
    for _ in range(25):
        base = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(4, 120))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["X", "é", "new"])
            values.append(rng.choice([" ", "\n", " \t"]).join(copy))
    rows = landed(spark, tmp_path, values)

    def shingles(text):
        words = re.findall(SPACE, (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(r[1]) for i, r in rows.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.document_groups(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows)


def test_mixed_sources(spark, tmp_path):
    rng = random.Random(4)
    rows = landed(spark, tmp_path, [None, "", *(" ".join("w" * rng.randint(1, 300)) for _ in range(400))], ["é", "a", None, "Z", "a", "a", "a"])
    size = {i: len(re.findall(SPACE, r[1] or "")) for i, r in rows.items()}
    sources = {s: sum(size[i] for i, r in rows.items() if r[2] == s) for s in ("Z", "a", "é", None)}
    weight = dict(zip(sources, (1, 2, 3, 1)))
    target, left, open_ = {}, sum(size.values()), set(sources)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sources[s]}
        target |= {s: 3 * sources[s] if full else share[s] for s in full or open_}
        left -= sum(3 * sources[s] for s in full)
        open_ = open_ - full if full else set()
    found = mixing.mixed_sources(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    taken = defaultdict(int)
    for r in found:
        source = rows[r.doc_id][2]
        assert (r.size, r.source_size) == (size[r.doc_id], sources[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sources)
    assert sorted(found) == sorted(mixing.mixed_sources(spark, str(tmp_path)).collect())


def test_packed_tokens(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    from tokenizers import Tokenizer

    pieces = ["don't", "DON'T", "'", "''s", "12", "3.4", " ", "\n\n", "é", "é", "ΑΣ", "中文", "😀", "...", "?!", "a1b2", " ", "\x85", "\x1f", "İ", "<|endoftext|>", "word", "Word", "-"]
    values = texts(pieces, 400, 5) + ["word " * 4095, "word " * 4096, "3" * 9000]
    rows = landed(spark, tmp_path, values)
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    want = {}
    for i, r in rows.items():
        ids = np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == want and len(found) == len(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_fingerprints_of_edited_texts(spark, tmp_path):
    rows = landed(spark, tmp_path, texts(["é", "word", " ", "\n\n", "😀", "x. "], 200, 6))
    order = sorted(rows, reverse=True)
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = rows[i][1] or "", rows[after][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), (text, other)
        assert by_text.setdefault(text, found[i].fingerprint) == found[i].fingerprint
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        if edited == text:
            assert found[i].edited_fingerprint == found[i].fingerprint and found[i].near_edited == 1
