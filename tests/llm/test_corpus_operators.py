"""Corpus operators against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm.corpora import SCHEMA, odd_rows, prose, split_words
from tidemark.llm import exact_dedup, language_model, mixing, near_dedup, packed_ids, pieces, quality, repeats, rule_voting
from tidemark.llm.spans import span_hashes
from tidemark.llm.text import distinct_share, stored, whole, words
from tidemark.session import run_dir


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies_keep_the_longest_original(spark, docs, none):
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "index"), buckets=4)
    got = exact_dedup.resolve(docs, index).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault("".join(split_words(text)), []).append((-len(text or ""), doc_id is None, doc_id))
    for r in got:
        group = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
        assert r.kept == (r.doc_id == r.keep_id)
    assert len(got) == len(odd_rows())
    # The same batch again changes nothing; later copies of known texts go.
    assert sorted(map(str, exact_dedup.resolve(docs, index).collect())) == sorted(map(str, got))
    later = spark.createDataFrame([(100, "one  two", None, None, None, None), (101, "new", None, None, None, None)], SCHEMA)
    assert [r.doc_id for r in exact_dedup.drop_copies(later, index).collect()] == [101]
    left = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, run_dir(spark, "index")))
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.resolve(none, index).count() == 0


def test_the_index_goes_on_at_its_location(spark, none):
    """A second session finds the texts of the first; only new ones stay."""
    location = run_dir(spark, "index")
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "ab"), (2, "d"), (3, "d ")], "doc_id long, text string")
    for docs, kept in ((first, {5: 5, 6: 6}), (second, {1: 5, 2: 3, 3: 3}), (second, {1: 5, 2: 3, 3: 3})):
        got = exact_dedup.resolve(docs, exact_dedup.DigestIndex(spark, location, exact_dedup.buckets_for(5)))
        assert {r.doc_id: r.keep_id for r in got.collect()} == kept
    assert exact_dedup.buckets_for(10**9) == 1000


def test_words_of_two_letters_have_hashes_of_their_own():
    """Words made up to defeat sums of powers: the letters of one are those of the other swapped."""
    one = np.array([bin(i).count("1") % 2 for i in range(1024)], np.uint8)
    data = np.concatenate([97 + one, 98 - one]).astype(np.uint8)
    a, b = span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert a != b


def test_near_copies_match_brute_force(docs, none):
    bags = {}
    for doc_id, text, *_ in odd_rows():
        w = split_words(text)
        if doc_id is not None and w:
            bags[doc_id] = Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    expected = {d: d for d, *_ in odd_rows() if d is not None}
    for a in sorted(bags):
        for b in sorted(bags):
            shared = (bags[a] & bags[b]).total()
            if a < b and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                expected = {k: min(expected[a], expected[b]) if v in (expected[a], expected[b]) else v for k, v in expected.items()}
    rows = near_dedup.near_copies(docs).collect()
    assert len(rows) == len(odd_rows())
    assert {r.doc_id: r.class_id for r in rows if r.doc_id is not None} == expected
    left = near_dedup.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(expected.values()))
    assert near_dedup.near_copies(none).count() == 0


def test_near_copies_of_one_original_match_brute_force(spark):
    """Edited copies of one text: about half are too far from it, and a few of
    those are close to one another; others are cut short."""
    draw = random.Random(3)
    base = prose(7, 120).split(" ")
    texts = [base, *(base[:n] for n in range(70, 120, 3))]
    for i in range(120):
        text = list(base)
        for place in draw.sample(range(120), draw.randint(1, 8)):
            text[place] = f"edit{i}x{place}"
        texts.append(text)
        if i % 10 == 0:
            texts.append([*text[:-1], "end"])
    rows = [(i, " ".join(t)) for i, t in enumerate(draw.sample(texts, len(texts)))]
    bags = {i: Counter(zip(*(t.split(" ")[k:] for k in range(5)), strict=False)) for i, t in rows}
    expected = {i: i for i in bags}
    for a in bags:
        for b in range(a + 1, len(bags)):
            shared = (bags[a] & bags[b]).total()
            if shared >= 0.8 * (bags[a].total() + bags[b].total() - shared) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    got = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    for r in got:
        assert (r.partner is None) == (sum(c == r.class_id for c in expected.values()) == 1)
        if r.partner is not None:
            a, b = bags[r.doc_id], bags[r.partner]
            shared = (a & b).total()
            assert r.doc_id != r.partner and shared >= 0.8 * (a.total() + b.total() - shared)
    assert 20 < len(set(expected.values())) < len(rows) - 20


def test_similar_sets_share_a_rare_shingle(spark):
    draw = random.Random(4)
    common = [draw.getrandbits(62) for _ in range(150)]
    sets = [(i, draw.sample(common, draw.randint(100, 150)) + [draw.getrandbits(62) for _ in range(draw.randint(0, 12))]) for i in range(80)]
    left: dict[int, dict] = {i: {} for i, _ in sets}
    for r in near_dedup.rare_shingles(spark.createDataFrame(sets, "id long, bag array<long>")).collect():
        left[r.id][r.band] = r.size - r.place
    similar = [(a, b) for a, x in sets for b, y in sets if a < b and len({*x} & {*y}) >= 0.8 * len({*x} | {*y})]
    assert len(similar) > 50
    for a, b in similar:
        enough = len({*sets[a][1]} & {*sets[b][1]})
        assert any(min(left[a][k], left[b][k]) >= enough for k in left[a].keys() & left[b].keys())


def test_few_dissimilar_sets_of_a_crowd_are_compared(spark):
    """Each set differs from a common one in 20 of 200 places, so two of them
    are just too different, but for some pairs that differ in 5 places."""
    draw = random.Random(6)
    common = [draw.getrandbits(62) for _ in range(200)]
    sets = [[*draw.sample(common, 180), *(draw.getrandbits(62) for _ in range(20))] for _ in range(200)]
    sets += [[*s[5:], *(draw.getrandbits(62) for _ in range(5))] for s in sets[:30]]
    keys = near_dedup.rare_shingles(spark.createDataFrame(list(enumerate(sets)), "id long, bag array<long>"))
    alone = spark.createDataFrame([], "id long, component long")
    pairs = {(r.a, r.b) for r in near_dedup._pairs(near_dedup._in_mixed(keys, alone)).distinct().collect()}
    similar = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if len({*x} & {*y}) >= 0.8 * len({*x} | {*y})}
    assert len(similar) >= 30 and similar <= pairs
    assert len(pairs) < 2 * len(similar)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    hashes = draw.integers(0, 2**63, 60, dtype=np.uint64)
    a, b = draw.integers(1, 9, 60), draw.integers(1, 9, 60)
    signed = near_dedup.bag_min_hash(2, np.repeat([0, 1], 60), np.tile(hashes, 2), np.concatenate([a, b]), 4096)
    assert abs((signed[0] == signed[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_repeated_passages_match_brute_force(docs, none):
    seen: dict[tuple, tuple] = {}
    windows, texts = [], {}
    for doc_id, text, *_ in odd_rows():
        texts[doc_id] = split_words(text)
    for doc_id in sorted(texts, key=lambda d: (d is None, d)):
        for i in range(len(texts[doc_id]) - 19):
            window = tuple(texts[doc_id][i : i + 20])
            windows.append((doc_id, i, seen.setdefault(window, (doc_id, i)) != (doc_id, i)))
    cut = {(d, i + k) for d, i, again in windows if again for k in range(20)}
    rows = repeats.remove_repeats(docs, parts=5).collect()
    assert len(rows) == len(odd_rows())
    for r in rows:
        kept = [w for i, w in enumerate(texts[r.doc_id]) if (r.doc_id, i) not in cut]
        assert (r.n_words, r.n_removed, r.text) == (len(texts[r.doc_id]), len(texts[r.doc_id]) - len(kept), " ".join(kept))
    assert repeats.remove_repeats(none, parts=5).count() == 0


def test_pieces_equal_the_unigram_library_and_come_back(docs, none, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as protos

    model = protos.ModelProto()
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = protos.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        # Scores of this size would leave the library no digits for the others.
        piece.score = max(piece.score, -33_000)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=str(path)), pieces.load_vocabulary(str(path))
    encoded = pieces.encode_pieces(docs, vocabulary)
    texts = {r[0]: r[1] or "" for r in odd_rows()}
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in encoded.collect())
    assert all(r.text == texts[r.doc_id] for r in pieces.decode_pieces(encoded, vocabulary).collect())
    assert all(r.n_tokens == len(library.encode(texts[r.doc_id])) for r in pieces.count_pieces(docs, vocabulary).collect())
    both = pieces.encode_and_decode(docs, vocabulary).collect()
    assert all((r.ids, r.text) == (library.encode(texts[r.doc_id]), texts[r.doc_id]) for r in both)
    assert pieces.count_pieces(none, vocabulary).count() == 0


def test_token_shards_hold_the_library_ids(spark, docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    shards = packed_ids.write_shards(docs, run_dir(spark, "ids"), library.to_str())
    got = sorted(packed_ids.read_documents(shards).collect(), key=lambda r: r.start)
    start = 0
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for r, (doc_id, text, *_) in zip(got, rows, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert packed_ids.read_documents(packed_ids.write_shards(none, run_dir(spark, "ids"), library.to_str())).count() == 0
    # A new file after every few texts gives the same documents.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        small = packed_ids.write_shards(docs, run_dir(spark, "ids"), library.to_str(), shard_ids=1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert small.count() > shards.count()
    assert sorted(map(str, packed_ids.read_documents(small).collect())) == sorted(map(str, got))


@pytest.mark.parametrize("high", [1, 7, 50_000, 2**32])
def test_packed_blocks_round_trip(high):
    draw = np.random.default_rng(high)
    for n in (0, 1, 255, 256, 1000):
        ids = draw.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
        ids[::40] = high - 1
        assert (packed_ids.read_shard(packed_ids.shard_bytes(ids, np.array([5]), np.array([n])))[0] == ids).all()


def test_rule_measures_match_brute_force(docs, none):
    rows = {r.doc_id: r for r in rule_voting.measures(docs).collect()}
    for doc_id, text, *_ in odd_rows():
        w = split_words(text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if split_words(x)]
        r = rows[doc_id]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(covered), len(lines) - len(set(lines)))
    assert rule_voting.judge_quality(none).count() == 0
    assert all(0 <= r.quality <= 1 for r in rule_voting.judge_quality(docs).collect())


def test_votes_separate_junk_from_prose(spark):
    good = [(i, prose(i, 120)) for i in range(60)]
    junk = [(100 + i, "| " + prose(i, 60).replace(" ", " | ")) for i in range(10)]
    judged = rule_voting.judge_quality(spark.createDataFrame(good + junk, "doc_id long, text string")).collect()
    assert all((r.quality >= 0.5) == (r.doc_id < 100) for r in judged)


def test_votes_tell_how_often_a_rule_misses_its_own_kind(spark):
    votes = [(1, 1)] * 9000 + [(-1, 0)] * 700 + [(0, 0)] * 300
    model = rule_voting.fit_votes(spark.createDataFrame(votes, "a int, b int"), ["a", "b"])
    assert 0.65 < model.votes["a"]["a"][rule_voting.REJECT] < 0.8


def test_few_distinct_words_are_found_in_long_texts(spark):
    """Each 200 words of the text are drawn from 25 of their own."""
    draw = random.Random(6)
    text = " ".join(draw.choice("abcdefghijklmnopqrstuvwxy") + str(i // 200) for i in range(4000))
    row = rule_voting.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.few_distinct_words, row.repeated_words) == (rule_voting.REJECT, rule_voting.KEEP)


def test_classifier_learns_from_labels(spark, docs, none):
    rows = [(i, prose(i, 100) if i % 3 else ("###" + prose(i, 40)).replace(" ", " ### "), f"s{i % 4}", "en") for i in range(120)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(5, None), (None, 1)], "doc_id long, quality int")
    host, path = F.col("source"), F.col("lang")
    got = quality.classify_quality(corpus, labels, host, path).collect()
    assert all(r.good == (r.doc_id % 3 > 0) for r in got if r.doc_id >= 60)
    assert quality.classify_quality(docs, labels, host, path).count() == len(odd_rows())
    assert quality.keep_good(docs, labels, host, path).columns == docs.columns
    assert quality.classify_quality(none, labels, host, path).count() == 0


def test_classifier_sees_repetition_behind_a_clean_start(spark):
    """Texts made up for the test: junk repeats one line, and the last text
    does so after 200 words of prose."""
    line = " ".join([prose(7, 8)] * 400)
    rows = [(i, prose(i, 300) if i % 2 else " ".join([prose(i, 8)] * 40), "s", "en") for i in range(80)]
    corpus = spark.createDataFrame([*rows, (80, f"{prose(80, 200)} {line}", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    got = quality.classify_quality(corpus, labels, F.col("source"), F.col("lang")).collect()
    assert {r.doc_id for r in got if r.good} == set(range(1, 80, 2))


def test_distinct_share_covers_every_block(docs):
    for r in docs.select("text", distinct_share(words(whole(F.col("text")))).alias("share")).collect():
        w = split_words(r.text)
        blocks = [w[max(0, min(i, len(w) - 200)) :][:200] for i in range(0, len(w), 200)]
        expected = sum(len(set(b)) / len(b) for b in blocks) / len(blocks) if w else None
        assert r.share == (expected and pytest.approx(expected))


def test_mix_meets_its_targets(spark, docs, none):
    rows = [(i, prose(i, 1 + i % 40), "abcd"[min(3, i % 8)]) for i in range(2000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights, targets, open_ = {"a": 1, "b": 2, "c": 3, "d": 1}, {}, set("abcd")
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            targets |= share
            break
        targets |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    taken = Counter()
    for r in plan:
        taken[r.source] += r.taken
        assert math.isclose(r.target, targets[r.source]) and r.taken <= 3 * r.size and len(r.positions) == r.copies
    assert all(abs(taken[s] - targets[s]) <= 40 for s in targets)
    assert mixing.plan_mix(docs).count() == len(odd_rows()) and mixing.plan_mix(none).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_mix_gives_each_use_its_place_in_training_order(spark):
    """Laid end to end in the order of their positions, the uses fill the mix without gaps."""
    rows = [(i % 290, prose(i, i % 40), (None, "a", "b", "c")[min(3, i % 8)]) for i in range(600)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(plan) == len(rows) and all(len(r.starts) == len(r.positions) == r.copies for r in plan)
    assert {r.copies for r in plan} >= {0, 1, 2}
    uses = sorted((start, position, r.size) for r in plan for start, position in zip(r.starts, r.positions))
    assert [position for _, position, _ in uses] == sorted(position for _, position, _ in uses)
    end = 0
    for start, _, size in uses:
        assert start == end
        end += size
    assert end == sum(r.taken for r in plan)


def test_encoded_corpus_keeps_the_training_order(spark):
    rows = [(i, prose(i, 1 + i * i % 97), f"s{i % 3}") for i in range(300)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = mixing.plan_mix(corpus).select("doc_id", F.explode("positions").alias("position"))
    expected = [r.doc_id for r in uses.sort("position", "doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(corpus_pipeline.mix_sources(spark, corpus, ""), "mixed")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(mixed.inputFiles()) > 3 and [r.doc_id for r in mixed.collect()] != expected
    encoded = stored(corpus_pipeline.encode(spark, mixed, ""), "encoded")
    assert [r.doc_id for r in encoded.sort("position").collect()] == expected


def test_language_model_beats_word_counts_on_held_out_texts(spark, docs, none):
    def page(i):
        own = [prose(10 * (i % 4) + k, 1) for k in range(10)]
        return " ".join(own[(i * 7 + k * k) % 10] for k in range(150))

    corpus = spark.createDataFrame([(i, page(i)) for i in range(400)], "doc_id long, text string")
    got = language_model.score_documents(corpus, F.col("doc_id") % 5 == 0).collect()
    counts = Counter(w for i in range(400) if i % 5 for w in [*page(i).split(), None])
    total = counts.total()
    for r in got[:50]:
        words = [*page(r.doc_id).split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (151, sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)
    assert language_model.score_documents(docs, F.col("doc_id") == 4).count() == len(odd_rows())
    assert language_model.score_documents(none, F.lit(False)).count() == 0
