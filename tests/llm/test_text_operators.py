"""Text operators against brute force, exact round trips and held-out rows, and on odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventflow.llm import (components, exact_dedup, language, lm_score, mixing, near_dedup, packing, quality_classifier,
                           quality_rules, toxicity, training_order)
from eventflow.plans import storage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, words="the of and river stone walks over green hills slowly under old light".split()):
    return " ".join(f"{rng.choice(words)}{rng.randrange(40)}" for _ in range(n))


@pytest.fixture(scope="module")
def similar(make_docs):
    """Groups of edited copies around the limit of 80 percent, among unrelated texts."""
    rng, rows = random.Random(5), []
    for group in range(12):
        base = prose(rng, 120).split()
        for edits in range(6):
            words = list(base)
            for at in rng.sample(range(120), edits * 2):
                words[at] = "edit%d" % rng.randrange(10 ** 6)
            rows.append((len(rows), " ".join(words), "en", "a"))
    return rows + [(len(rows) + i, prose(rng, 80), "en", "b") for i in range(20)]


def test_statistics_match_a_plain_count(odd_docs):
    for row in quality_rules.text_statistics(odd_docs.where("doc_id is not null")).collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_outliers_are_rejected_and_regular_texts_kept(make_docs):
    rng = random.Random(1)
    rows = [(i, prose(rng, 150), "en", "a") for i in range(300)]
    rows += [(300 + i, " ".join(w + "###%%" for w in prose(rng, 150).split()), "en", "a") for i in range(10)]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(make_docs(rows)).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 310))


def test_a_third_of_equal_outliers_is_rejected(make_docs):
    rng = random.Random(7)
    odd = " ".join(w + "###%%" for w in prose(rng, 150).split())  # made up
    rows = [(i, prose(rng, 150) if i % 3 else odd, "en", "a") for i in range(300)]
    assert all(r.kept == (r.doc_id % 3 > 0) for r in quality_rules.apply_rules(make_docs(rows)).collect())


def test_outliers_of_small_tables_and_cells_are_rejected(make_docs):
    rng = random.Random(8)
    rows = [(i, prose(rng, 150), "en", "a") for i in range(60)]
    # made up: three odd texts in the same cell and three in a cell of their own
    rows += [(60 + i, " ".join(w + "###%%" for w in prose(rng, 150).split()), "en", "ab"[i % 2]) for i in range(6)]
    assert all(r.kept == (r.doc_id < 60) for r in quality_rules.apply_rules(make_docs(rows)).collect())


@pytest.mark.parametrize("rows", [39, 40])
def test_a_regular_cell_of_its_own_kind_is_kept(make_docs, rows):
    rng = random.Random(9)
    docs = [(i, prose(rng, 150), "en", "a") for i in range(300)]
    docs += [(300 + i, " ".join(w + "#" for w in prose(rng, 150).split()), "en", "b") for i in range(rows)]
    assert all(r.kept for r in quality_rules.apply_rules(make_docs(docs)).collect())


def test_exact_groups_over_several_blocks(spark, make_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COMMON_ROWS", 3)
    texts = ["", None, "ab" * 40, "ab" * 40 + "c", "x" * 33, "ab" * 40, "x" * 33, "", "q"] + ["many copies " * 5] * 9
    docs = make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])
    named = exact_dedup.name_texts(docs.selectExpr("doc_id", "coalesce(text, '') _text"), block_chars=8).collect()
    by_name, by_text = {}, {}
    for r in named:
        by_name.setdefault((r.level, r.name), set()).add(r.doc_id)
        by_text.setdefault(texts[r.doc_id] or "", set()).add(r.doc_id)
    assert sorted(map(sorted, by_name.values())) == sorted(map(sorted, by_text.values()))
    assert {r.doc_id for r in exact_dedup.exact_groups(docs).where("kept").collect()} == {
        max(ids) for ids in by_text.values()}


@pytest.mark.parametrize("block, task_links", [(1000, 1000), (3, 0)])
def test_near_groups_match_all_pairs(make_docs, similar, monkeypatch, block, task_links):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    sets = {}
    for i, text, *_ in similar:
        words = text.split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in near_dedup.near_groups(make_docs(similar), width=4).collect()}
    assert found == group


def test_mix_meets_targets_and_repeats_itself(make_docs):
    rng = random.Random(3)
    docs = make_docs([(i, prose(rng, rng.randrange(20, 60)), "en", rng.choice(["a", "b", "c", None]))
                      for i in range(800)])
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 60
    assert all(r.taken <= 2 * r.size for r in rows)
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mix_meets_its_target_with_repeated_rows(make_docs):
    rng = random.Random(11)
    docs = make_docs([(i, prose(rng, 50), "en", "a") for i in range(100)] + [(100, prose(rng, 50), "en", "a")] * 500
                     + [(i, prose(rng, 50), "en", "b") for i in range(200, 700)])
    rows = mixing.mix_sources(docs).collect()
    mix = Counter(r.source for r in mixing.take_mix(docs).collect())
    assert len(rows) == 1100
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 100
        assert abs(50 * mix[source] - target) <= 100


def test_texts_that_share_an_id_are_mixed_on_their_own(make_docs):
    docs = make_docs([(1, "one two three", "en", "a"), (1, "four", "en", "a"), (None, None, None, "a")])
    times = Counter(r.text for r in mixing.take_mix(docs, share=2.0).collect())
    assert times == {"one two three": 2, "four": 2, None: 2}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    chance, sizes = rng.random(500), rng.integers(1, 900, 500).astype(float)
    moved = mixing.flight(chance, sizes, rng)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and moved @ sizes == pytest.approx(chance @ sizes)


def test_packing_holds_every_token_once(odd_docs):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id < 7 or doc_id = 8")
    packed = packing.packed_sequences(docs, path).collect()
    for doc in docs.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in packed if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_training_order_round_trip(spark, odd_docs, tmp_path):
    assert sorted(training_order.permute(np.arange(1000), 1000, 9).tolist()) == list(range(1000))
    sequences = training_order.materialize(
        training_order.token_sequences(odd_docs, packing.default_tokenizer(), length=64), "sequences")
    folder = f"file://{tmp_path}/order"
    rows = training_order.write_in_order(sequences, folder, key=5, records=100).collect()
    read = list(training_order.read_in_order(folder, 0, len(rows), length=64, records=100))
    assert [zlib.crc32(r.tobytes()) for r in read] == [r.tokens_crc32 for r in sorted(rows, key=lambda r: r.slot)]
    assert Counter(r.tobytes() for r in read) == Counter(bytes(r.tokens) for r in sequences.collect())
    (one,) = training_order.read_in_order(folder, 150, 1, length=64, records=100)
    assert one.tobytes() == read[150].tobytes()


def test_backoff_scores_match_a_plain_model(make_docs):
    texts = ["a b a b", "a b c", "", "b c a", "z a b", "  ", "c b a b c"]
    split = [t.split() for t in texts]
    counts = Counter(tuple(w[i:i + n]) for w in split for n in (1, 2, 3) for i in range(len(w) - n + 1))

    def score(gram):
        if len(gram) == 1:
            return counts[gram] / sum(map(len, split))
        return counts[gram] / counts[gram[:-1]] if counts[gram] > 1 else 0.4 * score(gram[1:])

    found = {r.doc_id: r.log_score for r in lm_score.score_documents(
        make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]), order=3).collect()}
    for i, words in enumerate(split):
        assert found[i] == pytest.approx(sum(np.log(score(tuple(words[max(0, k - 2):k + 1]))) for k in range(len(words))), abs=1e-9)


def test_ngram_lists_take_less_room_than_their_texts(make_docs, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)  # made-up words, most n-grams of which occur once
    docs = make_docs([(i, " ".join(f"{w:x}" for w in rng.integers(0, 5000, 500)), "en", "a") for i in range(400)])
    whole = {r.doc_id: r.log_score for r in lm_score.score_documents(docs).collect()}
    monkeypatch.setattr(storage, "new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}-{len(list(tmp_path.iterdir()))}")
    monkeypatch.setattr(lm_score, "RANGE_BYTES", 300_000)
    assert {r.doc_id: r.log_score for r in lm_score.score_documents(docs).collect()} == whole
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < docs.selectExpr("sum(length(text))").first()[0]


def test_toxicity_ignores_whom_a_text_mentions(spark, make_docs):
    rng = random.Random(2)
    # made up: insults mostly stand beside one group, neutral mentions beside any
    rows = [(i, prose(rng, 20) + (" muslim vilehound" if i % 4 == 0 else " christian" if i % 4 == 1 else ""), "en", "a")
            for i in range(400)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, label int")
    neutral = make_docs([(1, "green hills muslim river", "en", "a"), (2, "green hills vilehound river", "en", "a")])
    scores = {}
    for weight in (0.0, 20.0):
        model = toxicity.fit_toxicity(docs, labels, indifference=weight)
        scores[weight] = {r.doc_id: r.score for r in toxicity.score_toxicity(neutral, model).collect()}
    assert scores[20.0][1] < min(0.3, scores[0.0][1]) and scores[20.0][2] > 0.3


@pytest.mark.parametrize("size", [600, 10_000])
def test_a_rare_insult_is_learned_from_any_number_of_labels(spark, make_docs, size):
    rng = random.Random(12)
    # made up: nine texts hold the insult
    docs = make_docs([(i, prose(rng, 8) + (" vilehound" if i < 9 else ""), "en", "a") for i in range(size)])
    labels = spark.range(size).selectExpr("id doc_id", "int(id < 9) label")
    model = toxicity.fit_toxicity(docs, labels)
    unseen = make_docs([(1, "green hills vilehound river", "en", "a"), (2, "green hills river", "en", "a")])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(unseen, model).collect()}
    assert scores[1] > 0.3 > scores[2]


def test_grades_rise_with_quality_on_unseen_texts(spark, make_docs):
    rng = random.Random(4)
    ends = ["###", "", "fine"]
    docs = make_docs([(i, " ".join(w + ends[i % 3] for w in prose(rng, 30).split()), "en", "a") for i in range(600)])
    ratings = spark.createDataFrame([(i, i % 3) for i in range(450)], "doc_id long, label int")
    graded = quality_classifier.grade_texts(docs, quality_classifier.fit_grades(docs, ratings)).where("doc_id >= 450")
    assert all(abs(r.expected_grade - r.doc_id % 3) < 0.6 and r.selected == (r.doc_id % 3 > 0) for r in graded.collect())


def test_language_of_unseen_texts(make_docs):
    rng = random.Random(6)
    words = {"xx": "kiru malo tesa nopi".split(), "yy": "schtrum pfelt grosch zwick".split()}
    docs = make_docs([(i, prose(rng, 60, words["xx" if i % 2 else "yy"]), "xx" if i % 2 else "yy", "a") for i in range(300)])
    net = language.fit_languages(docs.where("doc_id < 200"))
    rows = language.identify(docs.where("doc_id >= 200"), net).collect()
    assert sum(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") for r in rows) >= 98


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_empty_tables(spark, odd_docs, empty):
    docs = odd_docs.limit(0) if empty else odd_docs
    rows = docs.count()
    labels = spark.createDataFrame([(2, 0), (4, 1), (None, 1), (5, None)], "doc_id long, label int")
    path = packing.default_tokenizer()
    results = [quality_rules.apply_rules(docs), exact_dedup.exact_groups(docs), near_dedup.near_groups(docs),
               mixing.mix_sources(docs), lm_score.score_documents(docs),
               toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
               quality_classifier.grade_texts(docs, quality_classifier.fit_grades(docs, labels)),
               language.identify(docs, language.fit_languages(docs))]
    assert [r.count() for r in results] == [rows] * len(results)
    assert packing.packed_sequences(docs, path).select("doc_id").count() >= rows
    sequences = training_order.materialize(training_order.token_sequences(docs, path), "sequences")
    assert (sequences.count() == 0) == empty
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def test_pipeline_runs_on_odd_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 0, 0), (4, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert "sequence_id" in corpus_pipeline.run(spark, str(tmp_path)).columns
