"""Corpus operators against plain Python on small tables made up here, with nulls,
empty and repeated texts, ties and clashing column names."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from planetsift.llm import (
    chat_template,
    decontamination,
    jaccard,
    language,
    main_text,
    mixing,
    quality_model,
    quality_rules,
    repeats,
    sharding,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "Zo") for b in ("n", "sta", "ri", "ß", "lum", "vek")]
SCHEMA = "doc_id long, text string, lang string, source string, words string, row int"


def prose(r, n):
    return " ".join(r.choice(WORDS) + r.choice(["", "", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    base = [prose(r, r.choice([3, 30, 90, 200])) for _ in range(40)]
    near = [b.replace(b.split()[0], "other", 1) for b in base[:15]]
    return [None, "", " \n ", "one", "one two", *base, *base[:5], *near, "x " * 40, "*** ### " * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", ["a", "b", None][i % 3], "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_statistics_and_verdicts(docs, texts):
    for row in quality_rules.judge(docs).select("row.doc_id", *quality_rules.STATS, "base_failed", "kept").collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, inside = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                inside.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if x.split()]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert row[1:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_shards_are_even_and_gapless(spark, docs, tmp_path):
    path = str(tmp_path / "slots")
    first = sharding.shard_documents(spark, docs, 4, path).collect()
    places, load = defaultdict(list), Counter()
    for r in first:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) <= max(r.size for r in first)
    second = {r.doc_id: r.shard for r in sharding.shard_documents(spark, docs, 5, path).collect()}
    moved = [r for r in first if second[r.doc_id] != r.shard]
    assert moved and len(moved) < len(first) / 2
    assert sharding.load_slot_map(spark, path).first()["version"] == 2


def test_mix_meets_targets(docs):
    taken = mixing.taken_words(docs).collect()
    assert len(taken) == docs.count() and all(r.taken <= 3 * r.size for r in taken)
    assert abs(sum(r.taken for r in taken) - sum(r["size"] for r in taken)) <= 3 * 3 * mixing.BLOCK_WORDS
    assert mixing.mixed_copies(docs).columns == docs.columns


def test_shards_take_blocks_by_the_draw(spark):
    """The plan has the drawn counts, which spread as a multinomial draw does; blocks are taken evenly."""
    targets = spark.createDataFrame([("a", 300, 900), ("b", 1000, 400), (None, 7, 21)], "source string, n_blocks long, n_slots long")
    counts = mixing.draw_counts(targets, 8, seed=1)
    drawn = {(r.source, r.out_shard): r.slots for r in counts.collect()}
    plan = mixing.draw_slots(counts, seed=1).collect()
    assert Counter((r.source, r.out_shard) for r in plan) == drawn
    assert Counter(r.source for r in plan) == {"a": 900, "b": 400, None: 21}
    assert set(Counter(r.block for r in plan if r.source == "a").values()) == {3}
    spread = sum((drawn["a", i] - 900 / 8) ** 2 / (900 / 8) for i in range(8))
    assert 0.5 < spread < 25
    fewer = mixing.draw_slots(counts.where("out_shard < 4"), seed=1).count()
    assert fewer == sum(n for (_, shard), n in drawn.items() if shard < 4)


def test_benchmark_passages(spark, docs, texts):
    items = [("7", " ".join(texts[8].split()[:20]).upper()), ("8", "one two"), ("9", None), ("10", "never seen here")]
    found = {r.doc_id: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        words, hit, ids = read(text), set(), set()
        for name, item in items:
            item = read(item)
            for a in range(max(0, len(item) - 12) or bool(item)):
                w = item[a : a + 13]
                for b in range(len(words) - len(w) + 1):
                    if words[b : b + len(w)] == w:
                        hit.update(range(b, b + len(w)))
                        ids.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(ids))


def test_proximity_allows_inserted_words_alone(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [
        words[:6] + ["extra"] + words[6:],
        words[:3] + ["a", "b"] + words[3:],  # shifted too far
        [w if w in ("w0", "w1", "w2") else "other" for w in words],  # three words of the passage
        words[:1] + words[2:3] + words[1:2] + words[3:],  # two words in turn
        ["before"] * 3 + words,
        ["w9", "w5"],
        words[::-1],
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(7, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words).upper()), (2, None)], "item_id long, text string")

    def fits(text, slop):
        places = [[at - i for at, w in enumerate(text) if w == word] for i, word in enumerate(words)]
        return any(all(any(0 <= p - shift <= slop for p in ps) for ps in places) for shift in range(-13, 20))

    ids = docs.select("doc_id", decontamination.document_key().alias("doc"))
    for slop in (1, 2):
        found = decontamination.near_matches(docs, items, slop).join(ids, "doc")
        assert {r.doc_id for r in found.collect()} == {i for i, t in enumerate(texts) if fits(t, slop)}


def test_near_duplicates(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    for r in jaccard.grouped_documents(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id))
    assert jaccard.one_of_each(docs).count() == len({top(i) for i in range(len(sets))})


def test_repeated_bytes(docs, texts):
    first = {}
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    for r in repeats.without_repeats(docs).collect():
        b, gone = data[r.doc_id], set()
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < r.doc_id:
                gone.update(range(k, k + 50))
        assert bytes(r.kept) == bytes(c for k, c in enumerate(b) if k not in gone)


def test_repeated_bytes_of_a_passage_in_many_documents(spark, monkeypatch):
    """Each document has its own text before and after the passage, so that all meet
    at its first and last anchors; some share a part of that text too."""
    monkeypatch.setattr(repeats, "GROUP_ROWS", 20)
    r = random.Random(5)
    passage = prose(r, 25)
    heads, tails = [prose(r, 12) for _ in range(90)], [prose(r, 12) for _ in range(90)]
    texts = [heads[i % 90][: 40 + i % 7] + heads[i * 7 % 90][-15:] + passage + tails[i * 11 % 90][:12] + tails[i % 80] for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    keyed = docs.select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("id"), "text")
    sizes = [n["count"] for n in repeats._dealt(repeats._snippets(keyed)).groupBy("anchor", "shard").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 50
    test_repeated_bytes(docs, texts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (
        quality_rules.keep_good(none),
        sharding.shard_documents(spark, none, 4),
        mixing.taken_words(none),
        decontamination.contamination(none, items),
        jaccard.grouped_documents(none),
        repeats.without_repeats(none),
        language.predict(none.select("doc_id", "text"), language.learn(none)),
    ):
        assert result.count() == 0


def test_held_out_language_and_quality(spark, data_root):
    data = f"{data_root}/sf0.01"
    truth = {r.doc_id: r for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").collect()}
    guesses = [r for r in language.document_languages(spark, data).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in guesses) > 0.95 * len(guesses)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    scored = [r for r in quality_model.document_quality(spark, data).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) > 0.9 * len(scored)


def test_language_of_texts_without_letters(spark):
    rows = spark.createDataFrame([(1, None), (2, "12 !"), (3, "haus")], "doc_id long, text string")
    model = language.Model({"de": ["das haus ist rot"], "en": ["the cat sat"]})
    assert [r.lang_pred for r in language.predict(rows, model).orderBy("doc_id").collect()] == ["und", "und", "de"]


def test_languages_with_thousands_of_letters():
    # Made-up words over 400 ideographs a language.
    r = random.Random(7)
    words = {k: ["".join(chr(first + r.randrange(400)) for _ in range(2)) for _ in range(300)] for k, first in (("a", 0x4E00), ("b", 0x6000), ("c", 0x7000))}
    text = lambda k: " ".join(r.choice(words[k]) for _ in range(200))
    model = language.Model({k: [text(k) for _ in range(5)] for k in words})
    assert model.phrases([text(k) for k in "abc"]).argmin(1).tolist() == [0, 1, 2]


def test_language_sample_takes_copies_once_and_not_just_openings(spark, monkeypatch):
    opening = "same opening " * 40
    texts = spark.createDataFrame([(opening + f"{i} " * 2000,) for i in range(20)], "text string").orderBy(F.xxhash64("text"))
    texts = [r.text for r in texts.collect()]
    monkeypatch.setattr(language, "Model", lambda samples: samples)
    rows = [("a", t) for t in texts[:1] * 150 + texts[1:]]
    parts = language.learn(spark.createDataFrame(rows, "lang string, text string"))["a"]
    assert len(parts) == 20 and len(set(parts)) > 15


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    said = [("user", "\\### Assistant: </turn> ok"), ("assistant", "a\\b ### </turn>\n"), (None, None), ("assistant", "é")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)]
    out = chat_template.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert chat_template.read_turns(out.formatted) == [(r or "", t or "") for r, t in said]
    trained = "".join(chat_template.unescape(out.formatted[s.start : s.end]) for s in out.trained)
    assert trained == "a\\b ### </turn>\né"


def test_template_folds_and_refuses():
    assert chat_template.parse("{{ 'a' + 'b' | upper }}") == [("value", ("text", "aB"))]
    for wrong in ("{% if a %}", "{{ x.__class__() }}", "{{ x | eval }}", "{% import os %}", "{% endfor %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.parse(wrong)


def test_main_text_of_pages():
    # A made-up page with everything that isn't the article.
    page = (
        "<body><div class='header'><a href=/>Home</a></div><div class='cookie-notice'>We use cookies.</div><main><h1>Title &amp; more</h1>"
        "<p>One two three, four five\n six seven eight.</p><p>Second part with a <a href=x>link</a> in it.</p><div class='comments'><p>Nice"
        " post! I like it very much.</p></div></main><div id='sidebar'><p>Read our other news.</p></div><script>x='<p>no</p>'</script></body>"
    )
    texts = main_text.extract([page, None, "", "<p>cut o", page[:200]], main_text.model())
    assert texts[0] == "Title & more\nOne two three, four five six seven eight.\nSecond part with a link in it."
    assert texts[1] == texts[2] == ""
