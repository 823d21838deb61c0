"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from planetsift.llm import resampling


def features(text, longest):
    found = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 50 for run in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_sort_of_all_scores(spark, longest):
    r = random.Random(9)
    texts = [" ".join(r.choice(["Sun", "rain", "ÄRA", "it's", "7"]) for _ in range(r.randrange(40))) for _ in range(300)] + [None, "", "one"]
    target = ["sun sun 7", None, "rain"]
    docs = spark.createDataFrame([(i * 7 - 500, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: r for r in resampling.resampled(docs, wanted, 20, longest, 50, least_words=10).collect()}

    found = {i * 7 - 500: features(t, longest) for i, t in enumerate(texts)}
    source, aim = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t, longest)[1])
    shares = [(aim[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (aim.total() + 50)) for b in range(50)]
    weight = {i: sum(math.floor(1000 * math.log(shares[b])) for b in f) for i, (_, f) in found.items()}
    score = {}
    for i in found:
        u = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score[i] = weight[i] + math.floor(-1000 * math.log(-math.log(u)))
    able = sorted((i for i in found if found[i][0] >= 10), key=lambda i: (-score[i], i))
    ranks = {i: n for n, i in enumerate(able[: len(able) // 5], 1)}
    assert got.keys() == found.keys()
    for i, row in got.items():
        assert row[1:] == (len(found[i][1]), found[i][0], weight[i], score[i], ranks.get(i))


def test_ties_go_to_smaller_ids_and_repeated_ids_stay_together(spark):
    scores = spark.createDataFrame([(i, 5) for i in range(-9, 11)] + [(99, 7), (None, None)], "doc_id long, score long")
    ranks = {r.doc_id: r["rank"] for r in resampling.draw(scores, F.lit(True), 20).collect() if r["rank"]}
    assert ranks == {99: 1, -9: 2, -8: 3, -7: 4}
    same = spark.createDataFrame([(1, 9)] + [(2, 5)] * 9, "doc_id long, score long")
    assert [r.doc_id for r in resampling.draw(same, F.lit(True), 50).collect() if r["rank"]] == [1]


def test_nth_value_over_the_widest_range(spark):
    values = [-(2**63), -5, -5, 0, 3, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.nth_value(rows, "v", n) for n in range(1, 7)] == [(v, values.index(v)) for v in values]


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = docs.limit(0)
    assert not resampling.resampled(none, docs, 50).count()
    assert resampling.resampled(docs, none.select("text"), 100, least_words=1).first()["rank"] == 1
