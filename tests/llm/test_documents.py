"""Benchmark passages, personal data, mixing and the whole pipeline on made-up documents."""

import itertools
import random
import re
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.decontaminate import drop_contaminated, find_benchmark_passages
from eventide.llm.mixing import leaf_budgets, mix_sources, word_count
from eventide.llm.personal_data import (KINDS, _groups, _mentions, _shape, all_spans,
                                        find_personal_data, fit_personal_data, infer,
                                        mask_personal_data, pattern_spans)
from tests.conftest import data_dir
from tests.llm.rows import documents, none, odd_documents, prose


def test_benchmark_passages_at_any_place(spark):
    items = {i: prose(1000 + i, n) for i, n in enumerate([8, 15, 19, 27, 40, 70, 300])}
    texts = [prose(i, 100) for i in range(10)]
    for k, item in items.items():
        for before in range(5):
            texts.append(f"{prose(k, 30 + before)} {item} {prose(k + 50, 31)}")
    texts += [items[3], items[3].upper(), " ".join(items[5].split()[:20])]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([*items.items(), (90, None), (None, texts[0]), (91, "too short")],
                                  "item_id int, text string")
    found = find_benchmark_passages(docs, bench).collect()
    expected = {(10 + 5 * k + before, k) for k in items for before in range(5)} | {(45, 3), (46, 3)}
    assert {(row.doc_id, row.item_id) for row in found} == expected
    assert all(texts[row.doc_id][row.start:row.end].lower() == items[row.item_id].lower().strip(".")
               for row in found)
    clean = drop_contaminated(docs, bench)
    assert sorted(row.doc_id for row in clean.collect()) == [*range(10), 47]


def test_benchmark_passages_with_a_word_more_or_less(spark):
    items = {i: prose(2000 + i, n).lower().strip(".") for i, n in enumerate([24, 36, 42, 46, 49])}
    copies = []
    for k, item in items.items():
        parts = item.split()
        for at in (2, len(parts) - 2, *[len(parts) // 2] * (len(parts) >= 46)):
            copies += [(k, " ".join([*parts[:at], "qua", *parts[at:]])),
                       (k, " ".join(parts[:at] + parts[at + 1:]))]
    copies.append((3, f"{items[3]} {items[3]}"))
    texts = [f"{prose(i, 30 + i % 4)} {copy} {prose(i + 90, 31)}" for i, (_, copy) in enumerate(copies)]
    bench = spark.createDataFrame([*items.items()], "item_id int, text string")
    found = find_benchmark_passages(documents(spark, texts), bench).collect()
    assert (sorted((row.doc_id, row.item_id) for row in found)
            == sorted([*((i, k) for i, (k, _) in enumerate(copies)), (len(copies) - 1, 3)]))
    twice = [texts[row.doc_id][row.start:row.end] for row in found if row.doc_id == len(copies) - 1]
    assert twice == [items[3]] * 2
    assert drop_contaminated(documents(spark, texts), bench).count() == 0


def test_short_benchmark_items_match_word_by_word(spark):
    items = ["Qua?", "qua quo", "Who saw qua quo?", "who saw the old qua today", "who saw the old qua today"]
    texts = ["who saw qua, quo", f"{prose(1)} Who saw the old qua today? {prose(2)}", "who saw the qua", "quo", ""]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    found = find_benchmark_passages(docs, bench).collect()
    assert sorted((row.doc_id, row.item_id, texts[row.doc_id][row.start:row.end]) for row in found) == [
        (0, 0, "qua"), (0, 1, "qua, quo"), (0, 2, "who saw qua, quo"), (1, 0, "qua"),
        (1, 3, "Who saw the old qua today"), (1, 4, "Who saw the old qua today"), (2, 0, "qua")]
    assert sorted(row.doc_id for row in drop_contaminated(docs, bench).collect()) == [3, 4]


def test_benchmark_search_of_odd_rows(spark):
    docs, bench = odd_documents(spark), spark.createDataFrame([(1, prose(7))], "item_id int, text string")
    assert [row.doc_id for row in find_benchmark_passages(docs, bench).collect()] == [5, 5]
    assert drop_contaminated(docs, bench).count() == docs.count() - 2
    assert drop_contaminated(docs, none(bench)).count() == docs.count()
    assert find_benchmark_passages(none(docs), bench).count() == 0


def plain_spans(text):
    """The patterns as they are stated, by the regular-expression module alone."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())

    def luhn(number):
        double = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in double) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              lambda m: all(int(part) <= 255 for part in m.group().split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, (rule, fits) in enumerate(rules, 1)
            for m in re.finditer(rule, text) if fits(m)]


def test_patterns_equal_their_plain_form():
    pick = random.Random(4)
    for n in range(20_000):
        letters = "0123456789 .-+()@a_é" if n % 2 else "12.+ -@a."
        text = "".join(pick.choices(letters, k=pick.randint(0, 50)))
        assert pattern_spans(text) == plain_spans(text), text


def test_field_adds_what_patterns_miss(spark):
    # Made-up numbers and addresses.
    texts = [f"{prose(i, 9)} +1 (706) 555-{1000 + i} {prose(i, 5)} 4111111111111111 "
             f"and 10.1.2.{i} or jo{i}@mail.example.org" for i in range(60)]
    texts += ["+1 (826) 555-4081 190.137.223.204", f"+1 (706) 555-1000 {prose(1, 90)} (706) 555-1000",
              "jo (at) mail.example.org",
              "order 20260302 of 1234 5678", "(706) 555-1000"]
    docs = documents(spark, texts)
    model = fit_personal_data(docs)
    rows = {row.doc_id: row for row in find_personal_data(docs, model).collect()}
    for i, text in enumerate(texts):
        exact = [(KINDS.index(s.kind) + 1, s.start, s.end) for s in rows[i].personal_data if s.pattern]
        assert exact == plain_spans(text)
    added = {i: [(s.kind, texts[i][s.start:s.end]) for s in rows[i].personal_data if not s.pattern]
             for i in range(60, 65)}
    assert added == {60: [("phone", "+1 (826) 555-4081")], 61: [("phone", "(706) 555-1000")],
                     62: [("email", "jo (at) mail.example.org")], 63: [], 64: []}
    masked = {row.doc_id: row.text for row in mask_personal_data(docs, model).collect()}
    assert masked[60] == "<PHONE> <IP>" and masked[63] == texts[63]


@pytest.mark.parametrize("gap", [2, 90])
def test_every_repeat_of_a_number_is_found(spark, gap):
    # Invented numbers: 555 is kept for fiction.
    full, plain = "+1 (706) 555-1000", "(706) 555-1000"
    taught = [f"{prose(i, 9)} +1 (706) 555-{1000 + i} {prose(i, 5)} and 10.1.2.{i}" for i in range(60)]
    taught += [f"{plain} {prose(i, 90)}" for i in range(60)]
    between = f" {prose(1, gap)} "
    texts = [between.join(order) for order in ([full, *[plain] * 5], [*[plain] * 5, full],
                                               [plain, plain, full, plain, plain, plain],
                                               [full + " 190.137.223.204", *[plain] * 5])]
    model = fit_personal_data(documents(spark, taught))
    rows = mask_personal_data(documents(spark, [*texts, between.join([plain] * 5)]), model).collect()
    masked = {row.doc_id: row.text for row in rows}
    assert [masked[i].count("<PHONE>") for i in range(5)] == [6, 6, 6, 6, 0]


def test_beliefs_equal_full_enumeration(spark):
    # Invented numbers, far enough apart that the field has no loops.
    texts = [f"{prose(i, 9)} +1 (706) 555-{1000 + i} {prose(i, 5)} and 10.1.2.{i}" for i in range(60)]
    model = fit_personal_data(documents(spark, [*texts, *[f"(706) 555-1000 {prose(i)}" for i in range(60)]]))
    gap = f" {prose(3, 90)} "
    full, plain = "+1 (706) 555-1000", "(706) 555-1000"
    for text in (gap.join([full, plain, plain]), gap.join([plain, "10.1.2.3", full]) + " 190.137.223.204"):
        mentions, labels = _mentions(text, pattern_spans(text))
        like = [i for i, (a, b) in enumerate(mentions) if text[a:b].endswith(plain)]
        form = max(like, key=lambda i: mentions[i][1] - mentions[i][0])
        shape = model.traits[_shape(text[slice(*mentions[form])])]
        near = [i for i in range(1, len(mentions)) if mentions[i][0] - mentions[i - 1][1] <= 100]
        chance = np.zeros((len(mentions), 5))
        for *kinds, hub in itertools.product(range(5), repeat=len(mentions) + 1):
            if any(label not in (-1, kind) for kind, label in zip(kinds, labels)):
                continue
            score = shape[hub] + sum(model.repeats[hub, kinds[i]] for i in like)
            score += sum(model.neighbours[kinds[i - 1], kinds[i]] for i in near)
            score += sum(model.traits[_shape(text[slice(*mentions[i])]), kinds[i]]
                         for i in range(len(mentions)) if i not in like and labels[i] < 0)
            chance[range(len(mentions)), kinds] += np.exp(score)
        beliefs = np.exp(infer(text, mentions, labels, model, rounds=200))
        assert np.allclose(beliefs / beliefs.sum(axis=1, keepdims=True),
                           chance / chance.sum(axis=1, keepdims=True), atol=1e-3)
        found = [span for span in all_spans(text, model) if span[0] == 4]
        assert len(found) == len(like)
        # Without the potentials of repeats, nothing tells that a plain one is a phone number.
        loose = replace(model, repeats=np.zeros((5, 5)))
        assert len([span for span in all_spans(text, loose) if span[0] == 4]) < len(like)


def test_only_whole_numbers_are_repeats():
    # Invented numbers.
    pieces = ["+44 20 7946 0000", "020 7946 0000", "20 7946 0000", "4111111111111111", "111111111",
              "4111 1111 1111 1111", "10.1.23.4", "10.12.3.4"]
    text, mentions = " ".join(pieces), []
    for piece in pieces:
        at = text.index(piece, mentions[-1][1] if mentions else 0)
        mentions.append((at, at + len(piece)))
    assert _groups(text, mentions).tolist() == [0, 0, 0, 1, 2, 1, 3, 4]


def test_personal_data_of_odd_rows(spark):
    docs = odd_documents(spark)
    for taught in (docs, none(docs)):
        model = fit_personal_data(taught)
        assert find_personal_data(docs, model).where("size(personal_data) > 0").count() == 0
        assert mask_personal_data(docs, model).exceptAll(docs).count() == 0
    assert find_personal_data(none(docs), model).count() == 0


def test_mix_meets_weights_and_keeps_shortages_among_siblings(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 100, ("web", "fr", "a"): 300,
             ("books", "en", "c"): 200, ("books", None, "c"): 5}
    rows = [(i, prose(i, 50), *leaf) for i, leaf in
            enumerate(leaf for leaf, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    weights = {("web",): 3, ("books",): 1, ("web", "en"): 2, ("books", None): 1}
    mixed = mix_sources(docs, weights, budget=1.0, max_epochs=2, seed=5).cache()
    used = {tuple(row[:3]): row.tokens for row in mixed.groupBy("domain", "lang", "source").agg(
        F.sum(word_count(F.col("text"))).alias("tokens")).collect()}
    total = 50 * 1005
    near = lambda found, wanted: abs(found - wanted) <= 50
    # The small book leaf can give ten texts; its sibling makes up for what it lacks.
    assert near(used["books", None, "c"], 10 * 50)
    assert near(used["books", "en", "c"], total / 4 - 500)
    # Source b holds two epochs of 100 texts; source a takes the rest of the language.
    assert near(used["web", "en", "b"], 200 * 50)
    assert near(used["web", "en", "a"], total / 2 - 200 * 50)
    assert near(used["web", "fr", "a"], total / 4)
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = mix_sources(docs.repartition(7), weights, budget=1.0, max_epochs=2, seed=5)
    assert again.exceptAll(mixed).count() == 0 == mixed.exceptAll(again).count()


def filled(tree, weights, given, epochs, node=()):
    """Budgets of the leaves below ``node``: siblings fill up by weight, the fullest first."""
    depth = len(node)
    if depth == 3:
        return {node: given}
    def room(child):
        return sum(size * epochs for leaf, size in tree.items() if leaf[:depth + 1] == child
                   and all(weights.get(leaf[:n], 1) for n in range(1, 4)))

    open_ = {child: room(child) for child in {leaf[:depth + 1] for leaf in tree if leaf[:depth] == node}}
    share = dict.fromkeys(open_, 0.0)
    wanted = {child for child, most in open_.items() if most and weights.get(child, 1)}
    while wanted:
        rise = given / sum(weights.get(child, 1) for child in wanted)
        full = {child for child in wanted if open_[child] <= weights.get(child, 1) * rise}
        for child in full or wanted:
            share[child] = open_[child] if full else weights.get(child, 1) * rise
        given -= sum(share[child] for child in full)
        wanted = wanted - full if full else set()
    return {leaf: n for child in open_ for leaf, n in
            filled(tree, weights, share[child], epochs, child).items()}


def test_budgets_equal_a_plain_version_on_random_trees(spark):
    pick = random.Random(4)
    path = ["level0", "level1", "level2"]
    for _ in range(12):
        tree = {(pick.choice("ab"), pick.choice("xyz"), str(n)): pick.randint(1, 400)
                for n in range(pick.randint(1, 12))}
        nodes = sorted({leaf[:n] for leaf in tree for n in (1, 2, 3)})
        weights = {node: pick.choice([0, 0, 1, 2, 5]) for node in pick.sample(nodes, len(nodes) // 2)}
        budget, epochs = pick.choice([0.3, 1.0, 2.5]), pick.choice([1, 3])
        supply = spark.createDataFrame([(*leaf, n) for leaf, n in tree.items()],
                                       "level0 string, level1 string, level2 string, supply long")
        got = leaf_budgets(supply, weights, budget, path, epochs).collect()
        want = filled(tree, weights, sum(tree.values()) * budget, epochs)
        assert {tuple(r[c] for c in path): round(r.budget, 6) for r in got} == {
            leaf: round(n, 6) for leaf, n in want.items()}, (tree, weights, budget, epochs)


def test_words_of_a_text_with_a_million_spaces(spark):
    text = F.concat(F.lit("a"), F.repeat(F.lit(" "), 1_000_000), F.lit("b"))
    started = time.monotonic()
    assert spark.range(20).select(F.sum(word_count(text))).first()[0] == 40
    assert time.monotonic() - started < 20


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark).withColumn("whole", F.lit(1)).withColumn("cut", F.lit("x"))
    mixed = mix_sources(docs, {}, budget=0.5, levels=("lang", "source"))
    assert mixed.columns == [*docs.columns, "epoch"]
    assert mixed.count() > 0
    assert mix_sources(none(docs), {("en",): 2}, 1.0, levels=("lang", "source")).count() == 0
    assert mix_sources(docs, {("en",): 0, ("fr",): 0, (None,): 0}, 1.0, levels=("lang",)).count() == 0


def test_pipeline_finds_pairs_just_at_the_threshold(spark):
    # These pairs share 40 of 50 shingles and no key of a search that overlooks 0.4 % of such pairs.
    texts = []
    for seed in (44, 416, 571, 896, 1748, 1889, 1962, 2006):
        start = prose(10_000 + seed, 49).split()
        texts += [" ".join(start), " ".join(start[:44] + prose(50_000 + seed, 5).split())]
    kept = corpus_pipeline.without_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, len(texts), 2))


def test_pipeline_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert docs.count() > 0
        if name != "mix":
            assert docs.columns == columns and docs.count() <= count
            count = docs.count()
    assert docs.columns == [*columns, "domain", "epoch"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_pipeline_stages_take_odd_rows(spark, stage):
    docs = odd_documents(spark)
    assert set(docs.columns) <= set(stage(spark, docs, data_dir("sf0.001")).columns)
    assert stage(spark, none(docs), data_dir("sf0.001")).count() == 0
