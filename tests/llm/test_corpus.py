"""Corpus operators against plain Python versions, on small rows made up for the test.

The rows include nulls, empty and blank texts, repeated rows and ids, a very long
text, and extra columns whose names the operators use themselves."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tollgate.llm import (
    decontamination,
    fingerprints,
    html_text,
    line_dedup,
    mixing,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from tollgate.llm.ordered import split_points, with_neighbours

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, `row` string, cut int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeiourstlnmdé", k=r.randint(2, 9))) for _ in range(words))


def rows(texts):
    return [(i, t, "en", f"s{i % 7}", len(t or ""), 0.5, "x", 1) for i, t in enumerate(texts)]


TEXTS = [
    prose(1), prose(1), prose(1) + " end", prose(2) + "\nShared line of the site.\n" + prose(3), None, "", " \n\t", "One",
    "Don't  stop<|endoftext|>now  你好 \U0001f600  x\n\n y", prose(4, 3000), "word " * 500, "A B C", "a b c",
]


@pytest.fixture(scope="module")
def docs(spark):
    full = rows(TEXTS)
    return spark.createDataFrame([*full, full[0], (3, "Other text, same id", None, None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_url_rules(spark):
    urls = [
        None, "", "no-scheme.com/en/", "http://a.com/", "https://WWW.Example.COM/en/1?x#y", "http://example.com/en/", "http://x.example.com/en/a",
        "http://example.com", "http://notexample.com/en/", "http://b.net/es/1", "http://b.net/ES/1", "http://net/fr/", "ftp://a.org?http://b.net/es/",
    ] * 2
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"), ("net", "/fr/", "allow"), (None, "/", "block")]

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, path string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    columns = ("page_id", "url", "host", "path", "rule", "verdict")
    assert values(found, *columns) == sorted(((i, u, *judge(u)) for i, u in enumerate(urls)), key=repr)
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_token_counts_equal_the_tokenizers(docs, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(
        ((r["doc_id"], len((r["text"] or "").encode()), len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()),
        key=repr,
    )
    assert values(token_counts.count_tokens(docs, TOKENIZER), "doc_id", "n_bytes", "n_tokens") == want
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_pieces_split_like_the_tokenizer():
    r = random.Random(5)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    signs = "ab'sTé1²٣_ \t\n\r\x0b\x1c\x85  　​!.你ß́🙂"
    counter = token_counts.TokenCounter(open(TOKENIZER, encoding="utf-8").read(), token_counts.whole_tokens(tokenizer))
    for _ in range(3000):
        text = "".join(r.choices(signs, k=r.randint(0, 14)))
        assert counter.count([text]) == [len(tokenizer.encode(text, add_special_tokens=False).ids)], repr(text)


def test_counts_stay_right_when_remembered_words_are_dropped(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    counter = token_counts.TokenCounter(open(TOKENIZER, encoding="utf-8").read(), frozenset())
    for i in range(20):
        texts = [prose(i % 3), "", prose(i)]
        assert counter.count(texts) == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_line_dedup(spark, empty):
    shared, near, short = "Cookies help us to serve you better.", "This line is on four sites only.", "Read more"
    made = [(i, f"{prose(i)}\n{shared}\n{short}" + (f"\n{near}" if i < 4 else ""), f"s{i}") for i in range(6)]
    made += [(1, made[1][1], "s1"), (9, None, "s1"), (10, "", None), (11, f"{shared}\n{shared}", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").withColumn("cut", F.lit("clash"))
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "source", "cut", "n_lines_cut"]
    want = [(i, t if i in (0, 9, 10) else "" if i == 11 else t.replace(f"\n{shared}\n{short}", ""), s) for i, t, s in made]
    assert values(found, "doc_id", "text", "source") == sorted(want, key=repr)
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_short_lines_are_judged_and_single_words_need_more_sites(spark):
    made = [(i, f"{prose(i)}\n\nRead more\nMenu" + "\nThe." * (i < 19) + "\n阅读更多内容请点击这里查看本网站的全部文章" * (i < 5), f"s{i}") for i in range(20)]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(made, "doc_id long, text string, source string"))
    want = [(i, t if i == 0 else f"{prose(i)}\n" + "\nThe." * (i < 19)) for i, t, _ in made]
    assert values(found, "doc_id", "text") == sorted(want, key=repr)


def test_line_spread_is_exact_near_the_threshold(spark):
    lines = spark.range(3 * 200).select(
        (F.col("id") % 3).alias("h1"), F.lit(0).alias("h2"), F.col("id").alias("doc_id"), F.lit(0).alias("text_hash"), F.lit(0).alias("at"),
        F.concat(F.lit("s"), F.least(F.floor(F.col("id") / 3), F.col("id") % 3 + 98)).alias("site"),
    )
    assert values(line_dedup.widespread_lines(lines, 100), "h1") == [(1,), (2,)]


def test_fingerprints(docs, empty):
    found = fingerprints.fingerprint_with_edits(docs).collect()
    texts = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: -r[0])
    assert sorted((r["doc_id"], r["n_chars"]) for r in found) == sorted((i, len(t)) for i, t in texts)
    unique = {i: t for i, t in texts if i not in (0, 3)}
    following = dict(zip(sorted(unique, reverse=True), sorted(unique, reverse=True)[1:]))
    for r in found:
        own, after = unique.get(r["doc_id"]), unique.get(following.get(r["doc_id"]))
        if own is not None and after is not None and following[r["doc_id"]] + 1 == r["doc_id"]:
            edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
            assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    long = next(r for r in found if r["doc_id"] == 9)
    assert long["near_edited"] > 0.15 > long["near_next"]
    assert len({r["fingerprint"] for r in found if r["doc_id"] in (0, 1)}) == 1
    assert fingerprints.fingerprint_with_edits(empty).count() == 0


def test_rows_with_one_key_are_sorted_by_several_tasks(spark):
    rows = spark.range(-1000, 1000).withColumn("key", F.when(F.col("id") % 10 == 0, F.lit("b")).otherwise("a"))
    found = with_neighbours(rows, F.col("key"), F.col("id"), {"next": F.col("id")}, {"last": F.col("id")})
    found = found.withColumn("task", F.spark_partition_id()).collect()
    order = sorted((r["key"], r["id"]) for r in found)
    ids = [None, *(i for _, i in order), None]
    assert {r["id"]: (r["last"], r["next"]) for r in found} == {i: (a, b) for a, i, b in zip(ids, ids[1:], ids[2:])}
    assert max(Counter(r["task"] for r in found).values()) < 600


def signed(x):
    return (x + 2**63) % 2**64 - 2**63


def plain_fingerprint(text):
    """The fingerprint as its definition says, element by element."""
    def longs(*values):
        h = 42
        for v in values:
            h = xxh64_intdigest(v.to_bytes(4 if isinstance(v, Place) else 8, "little", signed=True), seed=h)
        return signed(h)

    class Place(int):
        pass

    bits, words = fingerprints.PLACE_BITS, re.split(r"[ \t\n\x0b\f\r]+", text)
    one = [xxh64_intdigest(w.encode(), seed=42) for w in words]
    runs = [h ^ (turn(one, i + 1, 1)) ^ (turn(one, i + 2, 2)) for i, h in enumerate(one)]
    elements = sorted((signed(r) >> bits, i) for i, r in enumerate(runs))
    seen, numbered = Counter(), []
    for h, at in elements:
        n, seen[h] = seen[h], seen[h] + 1
        numbered.append((longs(h, Place(n - 1)) >> bits if n else h, at))
    chosen = sorted((at, h) for h, at in sorted(numbered)[: fingerprints.KEPT])
    hashes = [(h % 2 ** (64 - bits)) >> 1 for _, h in chosen]
    pairs = [longs(*hashes[i : i + 2]) % 2**64 for i in range(len(hashes))]
    return "".join(f"{p:016x}" for p in pairs) if text else ""


def turn(hashes, i, k):
    return (hashes[i] << k | hashes[i] >> (64 - k)) % 2**64 if i < len(hashes) else k


def test_fingerprints_equal_their_definition(docs):
    made = fingerprints.with_fingerprint(docs.select(F.coalesce("text", F.lit("")).alias("text")), "text", "own")
    for row in made.select("text", fingerprints.as_text(F.col("own")).alias("f")).collect():
        assert row["f"] == plain_fingerprint(row["text"]), row["text"][:50]


def test_places_far_into_a_text_keep_their_order(spark):
    hashes = [random.Random(i).getrandbits(64) - 2**63 for i in range(20)]
    table = spark.createDataFrame([(h, 5 + i) for i, h in enumerate(hashes)], "h long, at long")
    places = [F.collect_list(fingerprints._placed(F.col("h"), F.col("at") + far)) for far in (0, 2**24 - 9, 2**30 - 60)]
    near, *far = table.agg(*[p.alias(f"p{i}") for i, p in enumerate(places)]).select(*[fingerprints._pairs(F.col(f"p{i}")) for i in range(3)]).first()
    assert len(near) == 20 and far == [near, near]


def test_split_points_need_about_as_many_keys_from_any_number_of_tasks(spark, monkeypatch):
    rows, taken = spark.range(40_000), []
    collect = type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda self: taken.append(collect(self)) or taken[-1])
    for tasks in (4, 400):
        cuts = split_points(rows.repartition(tasks), F.lpad(F.col("id").cast("string"), 5, "0"), 16)
        assert len(cuts) == 15 and all(1000 < int(b) - int(a) < 5000 for a, b in zip(cuts, cuts[1:]))
    assert all(350 < len(t) < 700 for t in taken)


def test_fingerprints_see_moved_passages(spark):
    a, b = prose(1, 100), prose(2, 100)
    made = spark.createDataFrame([(f"{a} {b}", f"{b} {a}", prose(3, 200))], "x string, y string, z string")
    for name in "xyz":
        made = fingerprints.with_fingerprint(made, name, f"f{name}")
    near = made.select(*[fingerprints.likeness(F.col("fx"), F.col(f"f{n}")).alias(n) for n in "xyz"]).first()
    assert near["x"] == 1 > near["y"] > 0.5 > near["z"]


def test_near_duplicates(docs, empty):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g.encode(), seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    made = [(r["doc_id"], bits(r["text"])) for r in docs.collect()]
    group = {b: {b} for _, b in made}
    for x in group:
        for y in group:
            if (x ^ y).bit_count() <= 3 and group[x] is not group[y]:
                group[x] |= group[y]
                for z in group[x]:
                    group[z] = group[x]
    want = sorted((i, f"{b:016x}", min(j for j, c in made if c in group[b])) for i, b in made)
    found = simhash.near_duplicates(docs).withColumn("hex", simhash.fingerprint_text())
    assert values(found, "doc_id", "hex", "component_id") == sorted(want, key=repr)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_of_each(empty).count() == 0


def test_meeting_in_the_middle_finds_every_pair():
    import numpy as np
    import pyarrow as pa

    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in r.sample(range(64), r.randint(1, 4))) for b in base for _ in range(6)]
    bits = np.unique(np.array(base + near, dtype=np.uint64))
    batch = pa.RecordBatch.from_arrays([pa.array(bits.view(np.int64))], ["bits"])
    made = pa.Table.from_batches(list(simhash._variants(iter([batch])))).sort_by("value")
    links = pa.Table.from_batches(list(simhash._links(iter(made.to_batches(max_chunksize=97)))))
    root = {int(b): int(b) for b in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in zip(*(links[c].to_numpy().view(np.uint64).tolist() for c in "ab")):
        assert (a ^ b).bit_count() <= 3
        root[find(a)] = find(b)
    assert all(find(int(a)) == find(int(b)) for a in bits for b in bits[np.bitwise_count(bits ^ a) <= 3])


def test_decontamination(spark, empty):
    item, brief = prose(7, 25), "Seven WORDS, in: a short-item!"
    made = [
        "Intro " + re.sub("[a-z]", lambda m: m[0].upper(), item) + " outro", " ".join(item.split()[3:13]), " ".join(item.split()[:9]), brief, f"{brief} {brief}", None, "", prose(8),
        f"{item} {brief}",
    ]
    docs = spark.createDataFrame(rows(made) + rows(made)[:1], COLUMNS)
    items = spark.createDataFrame([(11, item), (2, brief), (2, brief), (3, None), (4, "?!"), (None, item[5:])], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def want(i, text):
        own, hit, ids = words(text), set(), set()
        for r in items.collect():
            sought = words(r["text"])
            for s in range(max(1, len(sought) - 9) if sought else 0):
                window = sought[s : s + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= {str(r["item_id"])} - {"None"}
        return i, len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)

    found = decontamination.contamination(docs, items)
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert values(found, *columns) == sorted((want(r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
    assert values(decontamination.drop_contaminated(docs, items), "doc_id") == [(2,), (5,), (6,), (7,)]
    assert decontamination.contamination(empty, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).filter("contaminated").count() == 0


def test_a_window_of_many_items_is_sought_once(spark):
    template = prose(5, 10)
    items = spark.createDataFrame([(i, f"{template} w{i}") for i in range(300)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"So: {template}."), (2, f"{template} w7 w8"), (3, prose(6))], "doc_id long, text string")
    found = decontamination.contamination(docs, items)
    assert values(found, "doc_id", "n_hit", "n_items") == [(1, 10, 300), (2, 11, 300), (3, 0, 0)]


def labelled(spark):
    """Clean prose, and junk or insults that the labels mark."""
    texts = [prose(i, 30 + i % 60) for i in range(300)]
    bad = [i % 5 == 0 for i in range(300)]
    junk = [re.sub(" ", "### ", t) if b else t for t, b in zip(texts, bad)]
    rude = [t.replace(" ", " you idiot ", 3) if b else t for t, b in zip(texts, bad)]
    labels = spark.createDataFrame([(i, int(not b), int(b)) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows(junk), COLUMNS), spark.createDataFrame(rows(rude), COLUMNS), labels


def test_quality_and_toxicity_on_held_out_rows(spark, docs, empty):
    junk, rude, labels = labelled(spark)
    for found, label in ((quality.quality_scores(junk, labels), "quality"), (toxicity.toxicity_scores(rude, labels), "toxic")):
        held = found.join(labels, "doc_id").filter("held_out")
        assert held.count() > 50 and held.filter(f"predicted != {label}").count() <= 0.05 * held.count()
    for score in (quality.quality_scores, toxicity.toxicity_scores):
        found = score(docs, labels)
        assert found.count() == docs.count() and found.filter("score BETWEEN 0 AND 1").count() == docs.count()
        assert score(empty, labels).count() == 0
        assert score(docs, labels.limit(0)).count() == docs.count()


def test_unrelated_texts_teach_toxic_terms_and_near_copies_count_once(spark):
    # "ob" has a smaller crc32 than any other word here, so all texts have it in common.
    made = [(i, int(i < 20), f"ob {'grobian' if i < 20 else 'neighbour'} {prose(i, 12)}") for i in range(60)]
    made += [(i, 1, f"ob copied {prose(99, 30)}" + "!" * (i % 3)) for i in range(60, 80)]
    learnt = toxicity.learnt_terms(spark.createDataFrame(made, "doc_id long, label int, text string"))
    assert "grobian" in learnt and "copied" not in learnt


def test_isotonic_scores_rise_with_the_margin():
    import numpy as np

    margin, y = np.array([1.0, 2, 2, 3, 4, 5]), np.array([0.0, 1, 0, 0, 1, 1])
    at, p = toxicity.isotonic(margin, y)
    assert np.allclose(np.interp(margin, at, p), [0, 1 / 3, 1 / 3, 1 / 3, 1, 1])


def test_mixing_meets_its_targets(spark, docs, empty):
    letters = {"a": "bcdf ghjk", "b": "12 34 56", "c": "#? !! ++"}
    made = [(i, " ".join(random.Random(i).choices(letters[k].split(), k=50)), k, "s") for i in range(150) for k in [("aaab" "c")[i % 5]]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    model = mixing.fit_domains(table, "lang")
    found = mixing.mix_to_targets(table, model, {"a": 1, "b": 1, "c": 2}).collect()
    total = sum(r["n_tokens"] for r in found)
    got = [sum(r["rate"] * r["n_tokens"] * r["probabilities"][i] for r in found) / total for i in range(3)]
    assert got == pytest.approx([0.25, 0.25, 0.5], abs=2e-3) and min(r["rate"] for r in found) >= 0
    rates = ("doc_id", "n_tokens", "domain", "copies")
    whole = mixing.with_mixing_rates(table, model, {"a": 1, "b": 1, "c": 2})
    assert values(whole, *table.columns) == values(table, *table.columns)
    assert values(whole, *rates) == sorted((tuple(r[c] for c in rates) for r in found), key=repr)
    assert mixing.mix_to_targets(docs, mixing.fit_domains(docs, "lang"), {"en": 1}).count() == docs.count()
    assert mixing.mix_to_targets(empty, mixing.fit_domains(empty, "lang"), {"en": 1}).count() == 0


def test_mixing_counts_a_tokenizers_tokens(spark, docs):
    counting = token_counts.token_counting(spark, TOKENIZER)
    # Made up: texts of equally many words, whose tokens differ widely between the two languages.
    words = {"a": ["the", "house", "is", "old"], "b": ["\u0436\u0449\u044b\u044d", "\u0444\u044e\u0445\u044f\u0439"]}
    made = [(i, " ".join(random.Random(i).choices(words[k], k=40)), k, "s") for i, k in enumerate("ab" * 60)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    rows = mixing.mix_to_targets(table, mixing.fit_domains(table, "lang"), {"a": 1, "b": 1}, counting).collect()
    assert sum(r["n_tokens"] for r in rows if r["domain"] == "b") > 2 * sum(r["n_tokens"] for r in rows if r["domain"] == "a")
    total = sum(r["n_tokens"] for r in rows)
    assert [sum(r["rate"] * r["n_tokens"] * r["probabilities"][i] for r in rows) / total for i in range(2)] == pytest.approx([0.5, 0.5], abs=2e-3)
    mixed = mixing.mix_to_targets(docs, mixing.fit_domains(docs, "lang"), {"en": 1}, counting)
    assert values(mixed, "doc_id", "n_tokens") == values(token_counts.count_tokens(docs, TOKENIZER), "doc_id", "n_tokens")


def test_html_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; title</h1><p><b>First  \n line.<br><p>Sec<i>ond</i></p><aside>Side</aside><form>Mail</form>"
        "<div class='comments'>Nice!</div></article><footer>&copy; us</footer>"
    )
    plain = "<body><div>Site name</div><p>{}</p><p>Call us today</p></body>"
    made = [
        (1, "http://a.com/x", page), (2, "http://b.com/n/1", plain.format("Story one")), (3, "http://b.com/n/2", plain.format("Story two")),
        (4, "http://c.com/", plain.format("Alone")), (5, None, None), (6, "x", ""), (7, "http://b.com/n/2", plain.format("Story two")), (8, "http://d.com", "<p>Cut &am"),
    ]
    found = dict(values(html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")), "page_id", "text"))
    assert found[1] == "Head & title\nFirst line.\nSecond"
    assert found[2] == "Story one" and found[3] in ("Story two", "Site name\nStory two\nCall us today")
    assert found[4] == "Site name\nAlone\nCall us today" and found[5] == found[6] == "" and found[8] == "Cut &am"
    assert html_text.extract_text(spark.createDataFrame(made[:0], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("page", [
    "<html class='has-header'><body><div class='content with-sidebar'><article>{}</article></div>",
    "<html class='header'><body><div class='sidebar'><nav>Menu</nav><article>{}</article></div><p>Call us</p>",
    "<form id='page'><div class='social'><main>{}</main></div></form><div class='related'><article>Other</article></div>",
    "<form><div class='menu'>Menu</div><h1>Title</h1>{}</form>",
    "<article>{}<div class='comments-area'>Nice!</div></article><div class='comments'><article>Nice! Really nice!</article></div>",
])
def test_elements_around_the_article_stay(page):
    text = "<p>The story begins here.</p><section id='related-work'><h2 id='notice'>Related work</h2><p>Others.</p></section>"
    want = "The story begins here.\nRelated work\nOthers."
    assert html_text.main_text(page.format(text)).removeprefix("Title\n") == want


@pytest.mark.parametrize("comments", [
    "<section id='comments'><article class='comment'>Nice!</article></section>",
    "<ol class='commentlist'><li><article class='comment-body'><h1>Nice!</h1></article></ol>",
    "<section id='comments'><h2>Comments</h2><p>Nice!</p></section>", "<article class='comment'>Nice!</article>",
])
def test_comments_go_and_headlines_stay(comments):
    head = "<div class='header'><h1>Head</h1></div><p>Story.</p><div class='share'>Share</div>"
    assert html_text.main_text(f"<main>{head}{comments}</main>") == "Head\nStory."
    assert html_text.main_text(f"<article>{head}</article>{comments}") == "Head\nStory."


def test_near_copies_of_a_page_leave_its_text_whole(spark):
    def page(*lines):
        return "".join(f"<p>{line}</p>" for line in ("Site name", *lines, "Call us today"))

    story = [prose(i, 12) for i in range(4)]
    made = [(1, "http://a.com/n/1", page(*story)), (2, "http://a.com/n/1?page=2", page(*story[:3], "Changed")), (3, "http://a.com/m", page(prose(9))),
            (4, "http://a.com/o", page(prose(10))), (5, "http://b.com/1", page(*story)), (6, "http://b.com/1?print", page(*story[1:]))]
    found = dict(values(html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")), "page_id", "text"))
    assert found[1] == "\n".join(story) and found[2] == "\n".join([*story[:3], "Changed"])
    assert found[3] == prose(9) and found[5] == "\n".join(["Site name", *story, "Call us today"])


def test_pages_that_mark_their_article_are_compared_too(spark):
    # Made up: the site's notice stands below the article on two pages and inside it on the third.
    notice, story = "<p>Read us on paper, too</p>", "<article><h1>{0}</h1><p>As ever.</p><p>{0} goes on.</p>{1}</article>{2}"
    made = [(1, "http://a.com/1", story.format("One", "", notice)), (2, "http://a.com/2", story.format("Two", notice, "")),
            (3, "http://a.com/3", story.format("Three", "", notice))]
    found = dict(values(html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")), "page_id", "text"))
    assert found == {i: f"{n}\nAs ever.\n{n} goes on." for i, n in ((1, "One"), (2, "Two"), (3, "Three"))}


def test_common_lines_is_a_longest_common_subsequence():
    def length(a, b):
        return 0 if not a or not b else 1 + length(a[1:], b[1:]) if a[0] == b[0] else max(length(a[1:], b), length(a, b[1:]))

    r = random.Random(1)
    for _ in range(300):
        a, b = (r.choices("abc", k=r.randint(0, 7)) for _ in range(2))
        shared = [a[i] for i in sorted(html_text.common_lines(a, b))]
        rest = iter(b)
        assert all(line in rest for line in shared) and len(shared) == length(a, b)
