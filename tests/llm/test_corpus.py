"""Corpus operators against plain restatements of their rules, on small rows made up for the tests."""

import itertools
import math
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarrykit.llm import (components, contamination, importance, language, language_model, mixing,
                           near_duplicates, perspectives, private_data, secret_scan, vector_search, words)

DOCS = "doc_id bigint, text string, source string, spans string"
ODD_TEXTS = [None, "", "   ", "\n", "a", "É é", "x" * 50_000, "b " * 20_000, "same text here", "same text here"]


def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, and a column named like a result."""
    return spark.createDataFrame([(i // 2 * 2, t, None if i % 3 else "s", "taken") for i, t in enumerate(ODD_TEXTS)]
                                 + [(None, "no id", "s", "x")], DOCS)


def tokens(text):
    return (text or "").encode().lower().split()


def test_words_agree_with_splitting():
    texts = [*ODD_TEXTS, "Ab  cd\x0b É\tx", "cd"]
    found = {}
    for part in words.words(pa.array(texts)):
        for i in range(len(part.starts) - 1):
            found[part.first + i] = part.hashes[part.starts[i] : part.starts[i + 1]].tolist()
    ids = {}
    for i, text in enumerate(texts):
        assert len(found[i]) == len(tokens(text)) == words.word_counts(pa.array([text]))[0]
        for word, value in zip(tokens(text), found[i], strict=True):
            assert ids.setdefault(word, value) == value
    assert len(set(ids.values())) == len(ids)


def test_secret_spans():
    # Made-up credentials.
    key = "qX7vPz0LkR3mW9tYb2Nd8HsJ"
    base, added = secret_scan.SecretFinder()(f'é token = "abc" PASSWORD:hunter22 private key {key} AKIA{"B2" * 8}')
    assert base == [("assign", 16, 33), ("access", 71, 91)]
    assert added == [("novel", 46, 46 + len(key))]
    twice = f"{key} comes first. The private key {key}, path v1/{key}"
    assert [twice[a:b] for _, a, b in secret_scan.SecretFinder()(twice)[1]] == [key, key, key]
    named = "The private account settings of the customer: customer_account_settings"
    assert secret_scan.SecretFinder()(named)[1] == []


def test_secrets_before_their_word_and_over_many_lines():
    # Made-up keys.
    draw = random.Random(6)
    signs = string.ascii_letters + string.digits + "+/"
    lines = ["".join(draw.choices(signs, k=64)) for _ in range(25)] + ["Qz7/k3A="]
    far = "the quick brown fox jumps over it " * 10
    for text, want in ((f"{lines[0][:40]} {far} is the auth token", [lines[0][:40]]),
                       ("-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n", lines),
                       ('"private_key": "' + "".join(f"{x}\\n" for x in lines) + '"', [lines[0], *["n" + x for x in lines[1:-1]], lines[-1]]),
                       ("\n".join(lines[:-1]) + "\nis the passphrase", lines[:-1]),
                       (f"{lines[0][:40]} {far * 3} is the auth token", [])):
        assert [text[a:b] for _, a, b in secret_scan.SecretFinder()(text)[1]] == want


def test_private_data_is_found_and_hidden():
    # Made-up addresses and numbers.
    text = "é a.b@c.org 10.0.0.300 10.0.0.3 and 4111 1111 1111 1111 +1 (555) 010-9999 x@y"
    base, added = private_data.find_private(text)
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert added == []
    for hidden in ("jo [at] mail [dot] org", "jo@mаil.org", "+one five five five zero one zero nine nine nine nine"):
        _, added = private_data.find_private(f"see {hidden} now")
        assert [f"see {hidden} now"[a:b] for _, a, b in added] == [hidden]
        assert hidden not in private_data.redacted(f"see {hidden} now")


def test_numbers_of_digits_and_words_are_found():
    # Made-up numbers.
    for kind, hidden in (("phone", "+1 555 zero one zero 9999"), ("phone", "+1 (five five five) 010-9999"),
                         ("card", "4111 one one one one 1111 1111"), ("card", "four one one one 1111 1111 1111")):
        _, added = private_data.find_private(f"see {hidden} now")
        assert [(k, f"see {hidden} now"[a:b]) for k, a, b in added] == [(kind, hidden)]
        assert private_data.redacted(f"see {hidden} now") == f"see <{kind}> now"
    assert private_data.find_private("one of 12 or two, 3 four") == ([], [])


def test_long_runs_are_scanned_in_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 100_000, "+" * 100_000, "token" * 40_000,
                 "1 " * 100_000, "one " * 50_000):
        private_data.find_private(text)
        secret_scan.SecretFinder()(text)


def link_rule(docs):
    sets = {}
    for doc_id, text in docs:
        w = tokens(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    return {d: (len(s), least[d]) for d, s in sets.items()}


@pytest.mark.parametrize("rare, group", [(32, 512), (2, 512), (2, 8)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, rare, group):
    """Also where nearly all shingles are frequent, and where groups exceed what a task compares."""
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    monkeypatch.setattr(near_duplicates, "GROUP", group)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    draw = np.random.default_rng(5)
    docs = [(i, t) for i, t in enumerate(["", None, "a b", "A b", "a b c d e", "a b c d e f"])]
    for base in range(2):
        text = [f"w{base}_{k}" for k in range(60)]
        for _ in range(16):
            copy = list(text)
            for at in draw.integers(0, 60, draw.integers(0, 3)):
                copy[at] = f"n{draw.integers(1000)}"
            docs.append((len(docs), " ".join(copy)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == link_rule(docs)


def test_near_copies_in_a_long_chain_of_shared_passages(spark, monkeypatch):
    """Each text is made of two passages that its neighbours have as well, which does not make them near copies."""
    monkeypatch.setattr(near_duplicates, "GROUP", 4)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    passages = [" ".join(f"p{i}_{k}" for k in range(30)) for i in range(31)]
    texts = [f"{a} {b}" for a, b in itertools.pairwise(passages)]
    docs = list(enumerate(texts + [t + " more" for t in texts[::3]]))
    got = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == link_rule(docs)


def test_unlike_texts_of_a_group_meet_only_by_their_entries(spark):
    n = 2000
    texts = spark.range(n).selectExpr("id AS text", "id AS part", "1L AS size", "X'00' AS shared")
    entries = spark.range(n - 1).selectExpr("id AS entry", "explode(array(id, id + 1)) AS text")
    assert near_duplicates.unsettled(texts, entries).count() == 2 * (n - 1)
    assert near_duplicates.unsettled(texts.withColumn("part", F.lit(0)), entries).isEmpty()


def test_near_copies_after_many_empty_texts(spark):
    text = " ".join(f"w{k}" for k in range(40))
    empty = spark.range(70_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    copies = spark.createDataFrame([(70_000 + i, f"{text} end{i}") for i in range(3)], "doc_id bigint, text string")
    got = near_duplicates.near_duplicates(empty.union(copies).coalesce(1)).where("n_shingles > 0").collect()
    assert {(r[0], r[2]) for r in got} == {(70_000 + i, 70_000) for i in range(3)}


def test_near_copies_of_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, one, "x"), (1, two, "x"), (2, f"{one} end", "x"), (3, f"{two} end", "x"), (4, three, "x"), (4, three, "y"),
            (None, f"{three} end", "x"), (None, "no id", "x"), (None, "no id", "x"), (5, "", "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, extra string")
    found = near_duplicates.near_duplicates(docs).where("n_shingles > 0").collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in found) == [(0, 0), (0, 0), (0, 4), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r[0] or 0, r[1] or "") for r in kept.collect()) == sorted(
        [(1, one), (1, two), (4, three), (0, "no id"), (5, ""), (5, "")])


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30), (50, 50), (None, 1)], "a bigint, b bigint")
    got = {r[0]: r[1] for r in components.components(links).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {30: 30, 40: 30, 50: 50}


@pytest.mark.parametrize("block, held", [(1024, 4_000_000), (2, 60)])
def test_vector_search_matches_all_products(spark, monkeypatch, block, held):
    """Also where queries and candidates come in several blocks."""
    for name, value in (("BLOCK", block), ("HELD", held), ("CHUNK", max(block, 10))):
        monkeypatch.setattr(vector_search, name, value)
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-50, 50, 6).tolist()) for i in range(300)] + [(300, []), (301, [50] * 6), (302, [50] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>").repartition(3)
    got = vector_search.search(table, table.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for q, x in rows[::50]:
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), v) for v, y in rows if v != q)
        want += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_vector_search_counts_repeated_rows_once(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(-50, 50, 6).tolist()) for i in range(100)]
    once = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    twice = spark.createDataFrame([r for r in rows for _ in range(2)], once.schema).coalesce(1)
    want = sorted(map(tuple, vector_search.search(once, once.where("vec_id < 5"), 10).collect()))
    assert len(want) == 50
    assert sorted(map(tuple, vector_search.search(twice, once.where("vec_id < 5"), 10).collect())) == want


@pytest.mark.parametrize("share", [2000, 5])
def test_language_model_sums_to_one_and_scores_pairs(spark, monkeypatch, share):
    """Whether all words count as frequent or few do."""
    monkeypatch.setattr(language_model, "FREQUENT", share)
    docs = spark.createDataFrame([(1, "a b a b c"), (2, "a b"), (3, "b c c"), (4, None)], "doc_id bigint, text string")
    model = language_model.train(docs)
    assert (model.tokens, model.distinct) == (14, 4)
    assert len(model.frequent) == {2000: 4, 5: 3}[share]
    lookup = language_model.Lookup(model)
    known = next(words.words(pa.array(["a b c unseen"]))).hashes
    every = np.append(known, language_model.END)
    for before in (*every, language_model.BEGIN):
        chance, _ = lookup.follow(np.full(len(every), before), every)
        assert chance.min() > 0 and math.isclose(chance.sum(), 1)
    row = language_model.score(docs, model).where("doc_id = 4").first()
    assert row["n_tokens"] == 1 and math.isclose(row["base_score"], math.log10(4.1 / 14.5))


def test_language_is_told_apart(spark):
    made = {"aa": "kalo miru tesa", "bb": "gresh wolt brund"}
    rows = [(i, " ".join(made[lang].split()[(i + k) % 3] for k in range(9)), lang) for i in range(20) for lang in made]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "Miru kalo", None)], "doc_id bigint, text string, lang string")
    got = {(r[0], r[1]) for r in language.identify(docs, language.learn_profiles(docs)).collect()}
    assert {(90, "und"), (91, "und"), (92, "aa"), (0, "aa"), (0, "bb")} <= got and len(got) == 43
    assert {r[1] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.held_out(F.lit(7), 4, zlib.crc32(b"7") % 4) is not None


def test_leaks_tolerate_replaced_words(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    changed = item.replace("five", "FIVE!").replace("eight", "acht")
    docs = spark.createDataFrame([(1, f"start {changed} end"), (2, "one two three four other words"), (3, None), (4, item)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string")
    assert {(r[0], r[2]) for r in contamination.find_leaks(docs, items).collect()} == {(1, 7), (4, 7)}
    assert {r[0] for r in contamination.without_leaks(docs, items).collect()} == {2, 3}


def test_leaks_of_short_items_and_shared_passages(spark):
    shared = " ".join(f"w{k}" for k in range(20))
    items = spark.createDataFrame([(1, f"{shared} a"), (2, f"{shared} b"), (None, shared), (3, "Who wrote Hamlet?"), (4, "yes"), (5, "?")],
                                  "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"start {shared} end"), (2, "they asked who wrote hamlet, then left"), (3, "who wrote"),
                                  (4, "who wrote a hamlet"), (5, "Yes"), (6, None)], "doc_id bigint, text string")
    got = contamination.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (1, 2), (1, None), (2, 3), (5, 4)} and len(got) == 5
    assert {r[0] for r in contamination.without_leaks(docs, items).collect()} == {3, 4, 6}


@pytest.mark.parametrize("length", [8, 10, 12, 15])
def test_leaks_are_found_wherever_words_are_replaced(spark, length):
    item = [f"w{k}" for k in range(length)]
    every = [" ".join("new" if k in at else w for k, w in enumerate(item))
             for at in itertools.combinations(range(length), length // 5)]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert contamination.find_leaks(docs, items).count() >= 0.97 * len(every)


def test_columns_may_be_named_like_those_used_inside(spark):
    rows = [(i, f"word{i} text" + " vile" * (i % 2), 1, 2, 3, 4) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, leaked int, leak int, labelled int, wanted int")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(20)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, "word3 text vile")], "item_id bigint, text string")
    assert contamination.without_leaks(docs, items).count() == 19
    assert importance.resample(docs, labels).columns == docs.columns


def test_resampling_drops_marked_texts(spark):
    rows = [(i, f"word{i % 7} text{i % 11} number {i}" + (" vile" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)] + [(None, 1, None)], "doc_id bigint, quality int, toxic int")
    kept = {r[0] for r in importance.resample(docs, labels).collect()}
    assert sum(i % 4 == 0 for i in kept) <= 2 and sum(i % 4 != 0 for i in kept) >= 148
    values = spark.createDataFrame([(float(v),) for v in [5, 5, 1, 9, 3, 3, 3]], "v double")
    assert [importance.kth_highest(values, "v", k, 2) for k in (1, 2, 3, 4, 7)] == [9, 5, 5, 3, 1]


def test_resampling_keeps_long_clean_texts(spark):
    """A word that mostly marks unwanted text does not outweigh a long text of wanted words."""
    draw = random.Random(7)

    def text(i):
        if i % 4 == 0:
            return "vile doubtful " + " ".join(f"junk{draw.randrange(50)}" for _ in range(20))
        long = i % 40 == 1
        return " ".join(f"good{draw.randrange(50)}" for _ in range(400 if long else 20)) + " doubtful" * long

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)], "doc_id bigint, quality int, toxic int")
    kept = {r[0] for r in importance.resample(docs, labels).collect()}
    assert set(range(1, 400, 40)) <= kept and sum(i % 4 == 0 for i in kept) <= 4


def test_mixture_meets_targets(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "w " * (i % 90), "abc"[i % 3]) for i in range(900)] + [(None, None, None)], "doc_id bigint, text string, source string")
    plan = mixing.Mixture(docs, block_words=16, shard_blocks=100)
    rows = plan.taken().collect()
    assert len(rows) == 901 and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) / own[0]["target"] - 1) < 0.02
    text = plan.filled().select(F.sum(F.size(F.split("text", r"\s+")))).first()[0]
    assert text == sum(r["taken"] for r in rows)
    monkeypatch.setattr(mixing, "RANGE_SHARDS", 3)
    held = {}
    for r in plan.shards().collect():
        held.setdefault(r["number"], []).extend(range(r["first"], r["first"] + r["n"]))
    assert {i: sorted(x) for i, x in held.items()} == {i: list(range(n)) for i, n in enumerate(plan.due.tolist()) if n}
    sizes = [r[0] for r in plan.shards().groupBy("shard").agg(F.sum("n")).select("sum(n)").collect()]
    assert len(sizes) == -(-sum(plan.due.tolist()) // 100) and max(sizes) - min(sizes) <= 5
    size = np.full(37, 37)
    assert sorted(mixing.permuted(np.arange(37), size, np.full(37, 5, np.uint64))) == list(range(37))


def test_perspectives_mask_only_the_speaker(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", "yo"),
                                   (1, 2, "bob", "yo"), (1, 3, "ann", None), (2, 0, "system", "alone")],
                                  "conv_id bigint, turn bigint, role string, text string")
    got = {r["speaker"]: r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(got) == {"ann", "bob"} and got["bob"]["turns"] == 4
    row = got["bob"]
    assert [row["text"][m["start"] : m["end"]] for m in row["mask"]] == ["yo<|im_end|>"]
    assert row["text"].count("<|im_end|>") == 4 and "user name=ann" in row["text"]


def test_operators_take_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for docs in (odd_docs(spark), odd_docs(spark).where("false")):
        n = docs.count()
        assert secret_scan.find_secrets(docs).count() == n
        assert private_data.redact(docs).columns == docs.columns
        assert importance.resample(docs, labels).count() == n
        assert contamination.without_leaks(docs, items).count() == n
        assert near_duplicates.near_duplicates(docs).count() == n
        assert language_model.score(docs, language_model.train(docs)).count() == n
        assert mixing.Mixture(docs).taken().count() == n
        assert language.identify(docs, language.learn_profiles(docs.withColumn("lang", F.lit("x")))).count() == n


def test_a_bucket_of_shingles_returns_one_row_for_each_sheet():
    sheets, low = 40, np.repeat(np.arange(6, dtype="u4"), [1, 2, 4, 8, 16, 40])
    place = np.concatenate([np.arange(n) for n in (1, 2, 4, 8, 16, 40)])
    given = [(5, s, near_duplicates.OPEN, low[place == s].tobytes(), np.full((place == s).sum(), s, "u2").tobytes())
             for s in range(sheets)]
    table = pa.table(dict(zip(("bucket", "sheet", "kind", "low", "row"), map(list, zip(*given, strict=True)), strict=True)))
    found = near_duplicates._classify(table).to_pylist()
    # However many kinds of shingles a sheet has: a row for each would multiply the work on a large corpus.
    assert [r["sheet"] for r in found] == list(range(sheets))
    first, last = found[0], found[-1]
    assert np.frombuffer(first["low"], "u4").tolist() == [1, 2, 3, 4, 5]
    rarest = near_duplicates.RAREST
    assert list(first["kinds"]) == [rarest, rarest + 1, rarest + 2, rarest + 3, near_duplicates.MANY]
    assert (list(last["kinds"]), np.frombuffer(last["row"], "u2").tolist()) == ([near_duplicates.MANY], [39])
