"""The corpus operators against brute-force versions, round trips and held-out
documents.  All texts, credentials and personal data here are made up for the
tests."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from itertools import product
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from urnaflow.llm import (components, exact, language, licences, lines, packing, pieces, pseudonyms, quality, secrets,
                          simhash)

SCHEMA = "doc_id long, text string, spans int, kept string"  # two columns clash with names of results
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
ODD = ["", None, " \n\t", "a", "é" * 5000, "same text here", "same  text\nhere", "same text here", "word " * 3000]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    return spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


OPERATORS = {
    "secrets": secrets.find_secrets, "simhash": simhash.near_duplicates, "quality": quality.judge_quality,
    "pieces": lambda d: pieces.sample_pieces(d, vocabulary("piece_bpe_32k.model")),
    "lines": lines.drop_repeated_lines, "packing": lambda d: packing.pack_documents(d, vocabulary("word_bpe_49k.json")),
    "exact": exact.find_duplicates, "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "key"),
    "licences": licences.find_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd, name):
    operator = OPERATORS[name]
    twice = odd.unionByName(odd).unionByName(spark.createDataFrame([(None, "no id", 0, "x"), (None, None, 0, "x")], SCHEMA))
    found = Counter(r["doc_id"] for r in operator(twice).collect())
    assert set(found) == {*range(len(ODD)), None} and min(found.values()) >= 2
    assert operator(odd.limit(0)).count() == 0


def test_secrets(spark):
    payload = "abcdefghij0123456789ABCDEFGHIJ"
    token = "ghp_" + payload + secrets.base62_crc32(payload)
    texts = [f'x password = "hunter2hunter2" {token} AKIA{"Q" * 16}', "İ tokEN:12345678 secret=short", "0" * 31, "f" * 32 + "g",
             "ghp_" + "z" * 36, "token=" + "ab12" * 10, "passwordpassword:abcdefgh"]
    spans = {k: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for k, r in by_id(secrets.find_secrets(frame(spark, texts))).items()}
    assert [s[0] for s in spans[0]] == ["assign", "github", "access"]
    assert spans[1] == [("assign", 2, 16)] and spans[2] == [] and spans[3] == [("hex", 0, 32)] and spans[4] == []
    assert spans[5] == [("assign", 0, 46), ("hex", 6, 46)] and spans[6] == [("assign", 8, 25)]
    assert secrets.redact(texts[5]) == "[SECRET]" and secrets.redact(texts[2]) == texts[2] and secrets.redact(None) is None


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="0af gAKI", max_size=120))
def test_hexadecimal_runs_are_all_found(text):
    text = text.replace("a", "a" * 9)
    want = [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
    assert [s for s in secrets.secret_spans(text) if s[0] == "hex"] == want


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = [int(b) for b in base]
    for b in base[:25]:  # chains of neighbours at distances up to 6
        for _ in range(8):
            b = b ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 7), dtype=np.uint64))
            prints.append(int(b))
    signed = [(p - 2**64 if p >> 63 else p,) for p in set(prints)]
    found = components.components(simhash.near_links(spark.createDataFrame(signed, "print long"), 4)).collect()
    root = {p: p for p, in signed}
    for _ in signed:
        for a, in signed:
            for b, in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a, in signed for b, in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 4):
            break
    assert {r["node"]: r["component"] for r in found} == {p: r for p, r in root.items() if p != r}


def test_crowded_anchors_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "RESIDENTS", 3)
    rows = spark.createDataFrame([(1 << k,) for k in range(30)] + [(0,)], "print long")
    found = components.components(simhash.near_links(rows, 4)).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 30


def test_near_duplicates_link_copies(spark):
    text = " ".join(WORDS[k * k % 12] + str(k) for k in range(400))
    found = by_id(simhash.near_duplicates(frame(spark, [text, text + " more", "else " * 9, text.upper(), None, ""])))
    assert [found[k]["component_id"] for k in range(6)] == [0, 0, 2, 0, 4, 4]
    assert found[4]["fingerprint"] == "0" * 16


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40))
def test_repeated_windows(words):
    seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
    assert quality.repeated_window_words(words) == len(covered)


@pytest.mark.parametrize("size", [1024, 1535, 2047, 4095, 5000, 16384, 135000])
def test_base64_is_incompressible(size):
    data = np.random.default_rng(size).bytes(size)
    for text in (base64.encodebytes(data)[:size], base64.b64encode(data)[:size]):
        assert quality.compression_verdict(text)[2] == "incompressible"


@pytest.mark.parametrize("size", [1100, 2100, 5000, 8000, 9000, 20000])
def test_a_good_half_hides_no_bad_one(size):
    rng = np.random.default_rng(size)
    prose = " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(size)).encode()
    half = size // 2
    assert quality.compression_verdict(prose[:size])[2] is None
    assert quality.compression_verdict(prose[:half + 50] + b"=" * (half - 50))[2] == "repetitive"
    if half >= 1024:
        assert quality.compression_verdict(base64.encodebytes(rng.bytes(half))[:half] + prose[:half])[2] == "incompressible"


def test_quality(spark):
    rng = np.random.default_rng(1)
    prose = " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(600))
    noise = " ".join("".join(map(chr, rng.integers(33, 127, 40))) for _ in range(200))
    found = by_id(quality.judge_quality(frame(spark, [prose, noise, "few words", " ".join(WORDS * 60), "a\n\na\n \nb # $"])))
    assert found[0]["kept"] and found[1]["reason"] == "incompressible" and found[2]["base_failed"]
    assert found[3]["base_failed"] and found[3]["n_repeat_words"] == 720 and found[3]["reason"] == "repetitive"
    assert (found[4]["n_dup_lines"], found[4]["n_symbols"], found[4]["word_chars"]) == (1, 2, 5)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=90), max_size=5), st.integers(0, 2**63))
def test_pieces_decode_to_the_text(texts, seed):
    sampler = pieces._sampler(vocabulary("piece_bpe_32k.model"), 0.5)
    seeds = np.arange(len(texts), dtype=np.uint64) + np.uint64(seed)
    found = sampler.encode(texts, seeds)
    assert [sampler.decode(ids) for ids in found] == texts
    assert all((sampler.encode([t], seeds[k:k + 1])[0] == found[k]).all() for k, t in enumerate(texts))


def test_pieces_follow_their_probabilities(spark):
    sampler = pieces._sampler(vocabulary("piece_bpe_32k.model"), 0.5)
    weight = {sampler.texts[k].decode(): float(np.exp(w)) for k, w in zip(sampler.ids, sampler.weights) if k >= 0}

    def cuts(word):
        return [((), 1.0)] if not word else [((word[:k], *rest), weight[word[:k]] * w) for k in range(1, len(word) + 1)
                                             if word[:k] in weight for rest, w in cuts(word[k:])]

    want = dict(cuts(" there"))
    drawn = sampler.encode(["x there"] * 5000, np.arange(5000, dtype=np.uint64))
    seen = Counter(tuple(sampler.texts[k].decode() for k in ids[1:]) for ids in drawn)
    for cut, w in want.items():
        assert abs(seen[cut] / 5000 - w / sum(want.values())) < 0.03
    coded = pieces.sample_pieces(frame(spark, ODD), vocabulary("piece_bpe_32k.model"))
    back = by_id(pieces.decode_pieces(coded, vocabulary("piece_bpe_32k.model")))
    assert [back[k]["text"] for k in range(len(ODD))] == ODD


def test_long_words_are_drawn_from_one_lattice():
    # 70 characters without a blank: those outside the vocabulary have one spelling, so only "there" can be cut.
    sampler = pieces._sampler(vocabulary("piece_bpe_32k.model"), 0.5)
    weight = {sampler.texts[k].decode(): float(np.exp(w)) for k, w in zip(sampler.ids, sampler.weights) if k >= 0}
    rare = "\U00020000"
    assert rare not in weight
    want = {}
    for cuts in product((False, True), repeat=4):
        cut = tuple("".join(c + "|" * here for c, here in zip("there", (*cuts, False))).split("|"))
        if all(piece in weight for piece in cut):
            want[cut] = np.prod([weight[piece] for piece in cut])
    known = len(sampler.words)
    drawn = sampler.encode([rare * 60 + "there" + rare * 5] * 5000, np.arange(5000, dtype=np.uint64))
    spelled = set(sampler.bytes.tolist())
    seen = Counter(tuple(sampler.texts[k].decode() for k in ids if k not in spelled) for ids in drawn)
    assert set(seen) <= set(want) and len(sampler.words) == known
    for cut, w in want.items():
        assert abs(seen[cut] / 5000 - w / sum(want.values())) < 0.03


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny", "a\nb\nc\nd\nz", "b\nc", "r\nr\nr\nr\nr", "\n\n\n\n", "\n\n\n\n"]
    found = by_id(lines.drop_repeated_lines(frame(spark, texts)))
    assert [found[k]["text"] for k in range(7)] == ["a\nb\nc\nd", "x\ny", "z", "b\nc", "r", "\n\n\n\n", "\n\n\n\n"]
    assert found[1]["removed"] == [1, 2, 3] and found[1]["n_lines"] == 5


def test_copies_of_short_texts_are_removed(spark):
    found = by_id(lines.drop_repeated_lines(frame(spark, ["a\nb", "c", "a\nb", "c", "a\nb\nc", "b", None])))
    assert [found[k]["removed"] for k in range(7)] == [[], [], [0, 1], [0], [], [], []]
    assert found[2]["text"] == found[3]["text"] == "" and found[4]["text"] == "a\nb\nc"


def test_languages_of_held_out_and_mixed_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    profiles = language.train_profiles(docs.where("doc_id % 2 = 0"))
    rows = docs.where("doc_id % 2 = 1").withColumn("found", language.language_of(docs["text"], profiles)).collect()
    assert sum(r["found"]["lang"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    long = {r["lang"]: r["text"][:3000] for r in rows if len(r["text"]) > 3000}
    _, _, mix = language.identify(long["de"] + " " + long["fr"], profiles)
    assert {k for k, _ in mix} == {"de", "fr"} and all(0.3 < share < 0.7 for _, share in mix)
    assert language.identify("12 !", profiles)[0] == language.identify(None, profiles)[0] == "und"
    nothing = language.train_profiles(docs.limit(0))
    assert language.identify("some text", nothing) == ("und", 0.0, [])


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abcE.,' \n<|>éÉǅΣ5"), st.characters()), max_size=40))
def test_word_ids_equal_those_of_the_whole_text(text):
    encoder = packing._encoder(vocabulary("word_bpe_49k.json"))
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text, 2), "<u4").tolist() == [*want, 2]


def test_packing(spark):
    texts = [" ".join(WORDS[:1 + k % 12]) * (1 + k % 7) for k in range(300)] + ["long " * 500, None]
    rows = packing.pack_documents(frame(spark, texts), vocabulary("word_bpe_49k.json"), capacity=128, windows=8).collect()
    encoder = packing._encoder(vocabulary("word_bpe_49k.json"))
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] * 4 == len(whole.get(r["doc_id"], b"")) and r["length"] * 4 == len(r["tokens"])
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + r["tokens"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert whole == {k: encoder.encode(t, 2) for k, t in enumerate(texts)}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sum(map(len, whole.values())) / 4 > 0.85 * 128 * len(sequences)


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=60))
def test_golomb_codes_decode(values):
    values = np.array(sorted(values), np.uint64)
    assert (exact.golomb_decode(len(values), *exact.golomb_encode(values)) == values).all()


def test_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact, "PER_OWNER", 20)  # several owners exchange messages
    texts = [t for k in range(60) for t in (f"text  {k % 25}", f"only {k}", f"text\n{k % 25}")]
    found = by_id(exact.find_duplicates(frame(spark, texts)))
    same = [re.sub("[\x20\x09-\x0D]+", " ", t) for t in texts]
    for k, text in enumerate(same):
        r = found[k]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same.index(text), same.count(text), same.index(text) == k)
        assert r["text_sha256"] == sha256(text.encode()).hexdigest()


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(7, "a b"), (7, "a b"), (9, "a  b"), (None, "c"), (None, "c"), (1 << 60, "d")]
    found = exact.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted((str(r["doc_id"]), r["group_size"]) for r in found) == [(str(1 << 60), 1), ("7", 3), ("None", 2)]


def test_pseudonyms(spark):
    texts = ["card 4994226020900891 or 4994-2260-2090-0891, not 4994226020900892", "4994226020900891", "born 1984-02-29 not 2023-02-30",
             "+1 (017) 555-7713 at 97.51.17.173, v1.2.3, 300.1.1.1", "a.b@mail.example.com", "plain"]
    found = {k: r["text"] for k, r in by_id(pseudonyms.pseudonymise(frame(spark, texts), "key")).items()}
    new = found[1]
    assert new != texts[1] and re.fullmatch("[0-9]{16}", new)
    assert found[0] == f"card {new} or {new[:4]}-{new[4:8]}-{new[8:12]}-{new[12:]}, not 4994226020900892"
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d not 2023-02-30", found[2]) and found[2] != texts[2]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} at \d+\.\d+\.\d+\.\d+, v1\.2\.3, 300\.1\.1\.1", found[3])
    assert "a.b@" not in found[4] and found[5] == "plain"


def test_dates_in_other_formats(spark):
    texts = ["1984-02-29", "29.02.1984.", "at 1984-02-29T10:00:00Z", "30.02.1984 and 1.29.02.1984"]
    found = {k: r["text"] for k, r in by_id(pseudonyms.pseudonymise(frame(spark, texts), "key")).items()}
    year, month, day = found[0].split("-")
    assert found[0] != texts[0] and found[1] == f"{day}.{month}.{year}."
    assert found[2] == f"at {found[0]}T10:00:00Z" and found[3] == texts[3]


def test_pseudonyms_never_meet(spark):
    from pyspark.sql import functions as F
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    assert spark.range(1000).select(pseudonyms.permuted_digits(digits, "key", "x")).distinct().count() == 1000


def test_licences(spark):
    texts = ["Released under the MIT License. MIT  license!", "mit-license apache\nLicense", "Licensed under CC BY-NC 4.0.", "mit licenses",
             "x " * 50 + licences.NOTICES[0][1].upper(), None]
    found = by_id(licences.find_licences(frame(spark, texts)))
    assert [(p["start"], p["label"]) for p in found[0]["places"]] == [(3, "mit"), (5, "mit")]
    assert [(p["start"], p["label"]) for p in found[1]["places"]] == [(0, "mit"), (2, "apache")]
    assert [n["label"] for n in found[2]["notices"]] == ["cc-by-nc"] and found[3]["places"] == found[3]["notices"] == []
    assert [n["label"] for n in found[4]["notices"]] == ["mit"] and found[5]["n_words"] == 0


def test_a_document_may_quote_all_notices(spark):
    texts = [" and also ".join(notice for _, notice, _ in licences.NOTICES), "plain words", "by the way"]
    found = by_id(licences.find_licences(frame(spark, texts)))
    assert {n["label"] for n in found[0]["notices"]} == {label for label, _, _ in licences.NOTICES}
