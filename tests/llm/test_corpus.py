"""Corpus operators against brute force, exact round trips and odd rows.

All texts, addresses and numbers are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from anlage.llm import decontamination, licenses, near_duplicates, packing, privacy, quality, simple8b, top_k, toxicity, urls

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "two words"), (None, None), (5, "word " * 30_000)]


def _docs(spark, rows=ODD):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, score int, label string")


def _prose(seed, words=60):
    picker = random.Random(seed)
    return " ".join("".join(picker.choice("bcdfglmnprst") + picker.choice("aeiou") for _ in range(picker.randint(1, 4))) for _ in range(words))


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [_prose(k) for k in range(6)]
    rows = [(k, t) for k, t in enumerate(base)]
    for k in range(60):
        words = base[k % 3].split()
        for _ in range(k % 7):
            words[random.Random(k).randrange(len(words))] = f"new{k}"
        rows.append((100 + k, " ".join(words)))
    rows += ODD
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                    group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=repr)
    got = near_duplicates.near_duplicate_groups(_docs(spark, rows), words=2)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_shingles", "component_id").collect()), key=repr) == want


def test_simple8b_round_trip():
    random_ = np.random.default_rng(3)
    for size in (0, 1, 1023, 1025, 20_000):
        values = random_.integers(0, 1 << 64, size, np.uint64) >> random_.integers(0, 64, size).astype(np.uint64)
        assert (simple8b.decode(*simple8b.encode(values), size) == values).all()


def test_packing_places_every_token_once(spark):
    rows = [(k, int(n)) for k, n in enumerate(np.random.default_rng(5).integers(0, 90, 400))] + [(None, None), (7, -1), (8, 1000)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, n long"), "n", {16: 16, 64: 60}).toPandas()
    assert placed["length"].sum() == sum(max(n or 0, 0) for _, n in rows)
    for _, inside in placed.groupby("bin"):
        inside = inside.sort_values(["offset", "length"])
        assert (inside["offset"] == inside["length"].cumsum() - inside["length"]).all()
        assert inside["length"].sum() <= inside["capacity"].iat[0] and inside["capacity"].nunique() == 1
        assert inside["capacity"].iat[0] == 16 or inside["length"].sum() > 16


def test_top_k_equals_brute_force(spark):
    points = np.random.default_rng(9).integers(-900, 900, (700, 8))
    points[300:500] = points[3]
    frame = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)] + [(None, [1] * 8), (9999, None)], "vec_id long, vector array<long>")
    found = top_k.top_inner_products(frame, F.col("vec_id") % 50 == 0, 10).toPandas().sort_values(["query_id", "rank"])
    for query, rows in found.groupby("query_id"):
        scores = points @ points[query]
        order = [int(k) for k in np.lexsort((np.arange(700), -scores)) if k != query][:10]
        assert rows["vec_id"].tolist() == order and rows["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 14


def test_template_matches_need_consistent_values(spark):
    item = "so Anna has 12 apples and walks 7 miles to the old market where Anna sells 12 of them today"
    other = item.replace("Anna", "Tom").replace("12", "31").replace("7 miles", "4.5 km")
    broken = other.replace("Tom sells", "Eve sells")
    docs = _docs(spark, [(10, f"Well. {item}."), (11, f"Well. {other}!"), (12, broken), (13, _prose(1)), *ODD])
    bench = spark.createDataFrame([(1, item), (2, None), (None, item)], "item_id long, text string")
    found = {r["doc_id"]: r["n_changed"] for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {10, 11} and found[10] == 0 < found[11]
    assert decontamination.drop_contaminated(docs, bench).columns == docs.columns


def test_one_odd_value_leaves_a_match(spark):
    long = "the boy put 12 apples on the table and " + _prose(3, 20) + " then he took 12 of them back to the shop"
    pears = "a boy has 2 apples and 2 pears in the bag that he takes to school with him"
    names = f"so Anna went to the shop and {_prose(4, 20)} before Anna came home with some of the bread"
    bench = spark.createDataFrame([(1, long), (2, pears), (3, names)], "item_id long, text string")
    docs = [(20, long.replace("took 12", "took 13")), (21, pears.replace("2 apples and 2", "3 apples and 5")), (22, names.replace("before Anna", "before Eve"))]
    found = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in decontamination.contaminated(_docs(spark, docs), bench).collect()}
    assert found == {(20, 1): 1, (21, 2): 1, (22, 3): 1}


def test_copied_items_are_found_inside_texts(spark):
    items = [
        "What is the capital of France?",
        "What is 12 + 7 * 3 - 48 / 6 + 5 * 2?",
        "Which gas do most plants take in from the air?",
        "How many of the 12 red apples did the boy eat?",
    ]
    texts = [f"{_prose(k)}, he asked {mark}{item}{mark} {_prose(k + 9)}" for k, item in enumerate(items) for mark in ('"', "\u201c", "")]
    texts += [f'{_prose(5)} asked "{items[3].replace("12", "31")}" {_prose(6)}', "What is the 12 7 3 48 6 5 of France"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(_docs(spark, [*enumerate(texts, 100), *ODD]), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + k, k // 3) for k in range(12)} | {(112, 3)}


def test_short_items(spark):
    bench = spark.createDataFrame([(1, "Paris"), (2, "what is 13 plus 9 today?"), (3, "What is the capital of France?")], "item_id long, text string")
    texts = ["We flew to Paris in May.", "Paris", f"{_prose(1)} and what is 13 plus 9 today? {_prose(2)}", f"{_prose(3)} and what is 4 plus 50 today? {_prose(4)}"]
    texts += [f'{_prose(5)} asked "What is the capital of Spain?" {_prose(6)}', "what is it today", "what is the capital of a firm"]
    found = decontamination.contaminated(_docs(spark, [*enumerate(texts, 100), *ODD]), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} == {(101, 1, 0), (102, 2, 0), (103, 2, 2), (104, 3, 1)}


def test_personal_data_equals_plain_patterns(spark):
    texts = ["a@b.co_x@d.com \U0001f600 a@b.c.", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 or +49 (30) 1234-5678", "9" * 20_000]
    docs = _docs(spark, [*enumerate(texts, 20), *ODD])
    found = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in privacy.personal_data(docs).collect()}
    assert found[20] == [(0, "a@b.co"), (0, "_x@d.com"), (0, "a@b.c")]
    assert found[21] == [(1, "1.2.3.4"), (1, "5.6.7.8")]
    assert found[22] == [(2, "4111 1111 1111 1111"), (3, "+49 (30) 1234-5678")]
    clean = {r["doc_id"]: r["text"] for r in privacy.redact(docs).collect()}
    assert clean[22] == "[CARD] or [PHONE]" and clean[23] == texts[3] and clean[1] is None


def test_words_that_reveal_an_identifier_are_spans(spark):
    rows = [(k, f"{_prose(k, 20)} write to quillfeather at q@example.org now {_prose(k + 50, 20)}") for k in range(5)]
    rows += [(k, f"{_prose(k, 20)} write to me at home now") for k in range(10, 40)]
    spans = [s for r in privacy.personal_data(_docs(spark, rows)).collect() for s in r["spans"] if s["kind"] == 4]
    assert {s["value"] for s in spans} == {"quillfeather"} and len(spans) == 5


def test_revealing_words_are_spans_wherever_they_stand(spark):
    far = _prose(77, 40)
    rows = [(0, f"{_prose(0, 20)} Quillfeather at q@example.org now. {far} So Quillfeather left")]
    rows += [(k, f"{_prose(k, 20)} Quillfeather left. {far} {_prose(k + 50, 20)} q@example.org") for k in range(1, 30)]
    rows += [(30, "Here quillfeather stands alone")] + [(k, f"{far} left now {_prose(k, 20)}") for k in range(40, 400)]
    got = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == 4] for r in privacy.personal_data(_docs(spark, rows)).collect()}
    assert got[0] == ["Quillfeather"] * 2 and all(got[k] == ["Quillfeather"] for k in range(1, 30)) and got[30] == ["quillfeather"]
    assert not any(got[k] for k in range(40, 400))


def test_names_are_judged_whatever_their_length_and_distance(spark):
    far = _prose(78, 60)
    # made-up names and addresses
    people = {"Lee": "q@example.org", "\u738b\u5c0f\u660e": "w@example.org"}
    rows = [(k, f"{name} {far} {_prose(k, 20)} mail {people[name]}") for k, name in enumerate(name for name in people for _ in range(8))]
    rows += [(k, f"{far} mail {_prose(k, 20)}") for k in range(40, 400)]
    got = {r["doc_id"]: {s["value"] for s in r["spans"] if s["kind"] == 4} for r in privacy.personal_data(_docs(spark, rows)).collect()}
    assert all(got[k] == {"Lee"} for k in range(8)) and all(got[k] == {"\u738b\u5c0f\u660e"} for k in range(8, 16))
    assert not any(got[k] for k in range(40, 400))


def test_many_identifiers_in_one_text(spark):
    line = "\U0001f600 write to user{}@example.org or +49 30 {:05d}, "
    text = "".join(line.format(k, k) for k in range(5_000))
    [row] = privacy.personal_data(_docs(spark, [(1, text)])).collect()
    assert len(row["spans"]) == 10_000 and all(text[s["begin"] : s["end"]] == s["value"] for s in row["spans"])
    [clean] = privacy.redact(_docs(spark, [(1, text)])).collect()
    assert clean["text"] == "\U0001f600 write to [EMAIL] or [PHONE], " * 5_000


def test_license_notices(spark):
    rows = [(k, f"{_prose(k)} {notice} {_prose(k + 9)}") for k, notice in enumerate(["Released under the MIT License.", "All rights reserved.", ""])]
    found = {(r["doc_id"], r["license"]) for r in licenses.license_notices(_docs(spark, rows + ODD)).collect()}
    assert found == {(0, "MIT"), (1, "all-rights-reserved")}


def test_common_licenses_and_versions_are_told_apart(spark):
    notices = {
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "SPDX-License-Identifier: ISC": "ISC",
        "released under the Unlicense": "Unlicense",
        "CC0 1.0 Universal": "CC0-1.0",
    }
    rows = [(k, f"{_prose(k)} {notice}. {_prose(k + 9)}") for k, notice in enumerate(notices)]
    found = {(r["doc_id"], r["license"]) for r in licenses.license_notices(_docs(spark, rows)).collect()}
    assert found == set(enumerate(notices.values()))


def test_url_rules_and_model(spark):
    good = [f"https://www.books{k}.org/read/{k}" for k in range(80)]
    bad = [f"http://win-cash{k}.biz/casino?x={k}" for k in range(80)]
    odd = [None, "no address", "HTTP://WWW.Books1.ORG?q", "https://new.org/read/11", "https://x.biz/casino"]
    pages = spark.createDataFrame(list(enumerate(good + bad + odd)), "page_id long, url string")
    rules = {f"books{k}.org/": "allow" for k in range(40)} | {f"win-cash{k}.biz/": "block" for k in range(40)}
    got = {r["page_id"]: r for r in urls.judge(pages, rules).collect()}
    assert all(got[k]["verdict"] == "allow" for k in range(80)) and all(got[k]["verdict"] == "block" for k in range(80, 160))
    assert (got[160]["host"], got[161]["path"], got[162]["host"], got[162]["rule"]) == ("", "", "www.books1.org", None)
    assert (got[163]["verdict"], got[164]["verdict"]) == ("allow", "block")


def test_urls_without_scheme_and_queries_are_judged(spark):
    known = [f"https://good{k}.org/a?read=book{k}" for k in range(60)] + [f"https://bad{k}.biz/a?win=cash{k}" for k in range(60)]
    new = ["books.org/a", "cash.biz/a", "https://new.net/a?read=book", "https://new.net/a?win=cash"]
    rules = {f"good{k}.org/": "allow" for k in range(60)} | {f"bad{k}.biz/": "block" for k in range(60)}
    pages = spark.createDataFrame(list(enumerate(known + new)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge(pages, rules).collect()}
    assert [got[k] for k in range(120, 124)] == ["allow", "block"] * 2


def test_rare_url_parts_count_however_many_urls_there_are(spark):
    # two of 4,000 long addresses in each class hold the telling part
    long = "".join(chr(97 + k % 26) for k in range(120))
    urls_ = [f"https://{side}.org/{long}/{'qzq' if side == 'a' and k < 2 else 'xjx' if k < 2 else 'the'}/{k}" for side in "ab" for k in range(4000)]
    pages = spark.createDataFrame(list(enumerate([*urls_, "https://c.org/qzq/", "https://c.org/xjx/"])), "page_id long, url string")
    got = {r["page_id"]: r["ratio"] for r in urls.judge(pages, {"a.org/": "allow", "b.org/": "block"}).where("page_id >= 8000").collect()}
    assert got[8000] > 0.1 and got[8001] < -0.1


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_learn_and_score_held_out_rows(spark, data_dir, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    if label == "quality":
        scored, name = quality.score(docs, quality.train(docs, labels)), "quality_score"
    else:
        scored, name = toxicity.score(docs, toxicity.learn(docs, labels)), "toxicity"
    known = scored.join(labels, "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").select(name, label).toPandas()
    assert ((known[name] >= 0.5) == (known[label] == 1)).mean() > 0.9
    assert toxicity.fold("YОU 1D10T!") == " you idiot "


def test_odd_and_empty_tables_pass_every_stage(spark, workdir):
    # the last columns clash with names that the stages might use for themselves
    clashes = ["_id", "_key", "_spans", "id", "key", "row", "node", "quality_score", "text_key", "_text_key"]
    fields = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} long" for c in clashes)
    spark.createDataFrame([(1, 1, 0), (4, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, _prose(3))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for rows in ([(i, t, None, None, None, *[5] * len(clashes)) for i, t in ODD], []):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, spark.createDataFrame(rows, fields), workdir)
            assert docs.count() >= (len(set(ODD)) - 1 if rows and name == "packing" else 0)
            assert name == "packing" or docs.select(*clashes).distinct().count() <= 1
            assert name == "packing" or re.split(r"\W+", " ".join(docs.columns)) == [f.split()[0] for f in fields.split(", ")]


def test_labels_of_the_held_out_fold_change_nothing(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    turned = labels.select("doc_id", *[F.when(hidden, 1).otherwise(F.col(c)).alias(c) for c in ("quality", "toxic")])
    assert toxicity.learn(docs, labels) == toxicity.learn(docs, turned)
    one, two = quality.train(docs, labels), quality.train(docs, turned)
    assert (one.offset, one.slope, one.prior) == (two.offset, two.slope, two.prior)
