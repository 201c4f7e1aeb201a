"""Operators on texts against public libraries and brute force, odd rows included."""

import collections
import hashlib
import html
import itertools
import os
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (
    byte_pairs, fingerprints, main_text, mixing, near_duplicates, personal_data, token_files, toxicity,
)

ODD = [None, "", " ", "\n a  b \n", "one", "it's we'll DON'T stop", "x" * 30_000, "ab " * 5_000, "12½²٣ a b c",
       "<|endoftext|>", "😀👨‍👩‍👧 é", "\x1c a \x1d\t\tb", "same text", "same text"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns that clash with the operators' own."""
    rows = [(i, t, "src", "mine", "mine") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, size string")


def test_byte_pairs_match_the_library_and_round_trip(odd, folder):
    path = os.path.join(folder, byte_pairs.RANKS_FILE)
    tokens = byte_pairs.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    rows = byte_pairs.decode(byte_pairs.encode(odd, path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["data"]).decode() == (row["text"] or "")
    assert byte_pairs.encode(odd.limit(0), path).count() == 0


def test_perfect_hash_is_minimal_and_exact():
    keys = [b"%d" % i for i in range(1000)]
    table = byte_pairs.PerfectHash(keys)
    assert [table.index(k) for k in keys] == list(range(1000)) and sorted(table.slots) == list(range(1000))
    assert table.index(b"other") == -1 and byte_pairs.PerfectHash([]).index(b"x") == -1


def test_token_files_keep_order_and_ids(spark, odd, folder, tmp_path):
    vocabulary = os.path.join(folder, token_files.VOCABULARY_FILE)
    token_files.write_token_files(odd, str(tmp_path / "files"), vocabulary)
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect()):
        want = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(row["ids"], "<i4").tolist() == want and row["start"] == start
        start += len(want)
    token_files.write_token_files(odd.limit(0), str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_coder_round_trips_over_groups_of_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "_SIDE_BY_SIDE", 2)
    ids = np.random.default_rng(3).zipf(1.2, 5 * token_files.BLOCK + 1) % 3000
    coded = token_files.encode_ids(ids)
    assert (token_files.decode_ids(coded) == ids).all()
    assert len(coded) < 2 * len(ids)


def test_coder_learns_within_a_block():
    # What follows the last two ids is always the same here, but each id is as frequent as any other.
    ids = np.tile(np.random.default_rng(4).permutation(300), 12)
    assert len(token_files.encode_ids(ids)) < len(ids) / 3


def test_range_coder_round_trips_and_notices_damage():
    random = np.random.default_rng(0)
    for ids in ([], [0], [7] * 5000, [2 ** 30, 1, 2] * 2000, random.integers(0, 50_000, 5000), random.zipf(1.3, 5000) % 999):
        assert token_files.decode_ids(token_files.encode_ids(np.array(ids))).tolist() == list(ids)
    coded = bytearray(token_files.encode_ids(random.integers(0, 1000, 3000)))
    coded[-40] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_ids(bytes(coded))


# Made-up personal data for the tests.
PERSONAL = ("mail a.b@c.example.com, b@d.ex.org_x a@b c@@d.ef ip 10.2.30.255 1.2.3.256 card 4111 1111-1111 1111 "
            "4111111111111112 phone +1 (212) 555-0142 or +12 now. Old (646) 555-0199, too")


def test_tagged_cards_pass_their_check_digit():
    tagger = personal_data.fit_tagger()
    texts = [f"My card {n} expires soon. Charge card {n}" for n in ("4111 1111 1111 1112", "5500-0000-0000-0005", "4111111111111112")]
    added = [text[s:e] for text, own in zip(texts, personal_data.find_spans(texts, tagger)) for s, k, e, ruled in own
             if k == 2 and not ruled]
    assert not added


def test_rules_match_their_patterns():
    random = np.random.default_rng(1)
    texts = [PERSONAL] + ["".join(random.choice(list("a1.@+- ()9"), 200)) for _ in range(200)]
    for text in texts:
        want = [(m.start(), 0, m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m.group().split("."))]
        want += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 14 <= len(d := re.sub(r"\D", "", m.group())) <= 19
                 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0]
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 10 <= len(re.sub(r"\D", "", m.group())) <= 15]
        assert personal_data.rule_spans(text) == sorted(want)


def test_tagger_adds_what_rules_miss_and_redaction_hides_it(spark, odd):
    rows = odd.unionByName(odd.limit(1).withColumn("text", F.lit(PERSONAL)).withColumn("doc_id", F.lit(99).cast("long")))
    found = {r["doc_id"]: r["spans"] for r in personal_data.with_spans(rows).collect()}
    assert {PERSONAL[s.start:s.end] for s in found[99] if not s.by_rule} >= {"(646) 555-0199"}
    assert not any(spans for key, spans in found.items() if key != 99)
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.redact(rows).collect()}
    assert "555-0199" not in cleaned[99] and "<phone>" in cleaned[99]
    assert all(cleaned[i] == t for i, t in enumerate(ODD))


def test_segments_are_the_maximal_ones():
    weights = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], dtype=float)  # the published example
    assert toxicity.segments(weights) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.segments(np.array([-1.0, 0.0])) == []


def plain_segments(weights, offset=0):
    """The segment of largest score, then those of the parts left and right of it."""
    before = np.concatenate([[0], np.cumsum(weights)])
    found = [(before[e] - before[s], s - e, -s) for s in range(len(weights)) for e in range(s + 1, len(weights) + 1)]
    if not found or max(found)[0] <= 0:
        return []
    score, size, start = max(found)
    start, end = -start, -start - size
    return [*plain_segments(weights[:start], offset), (offset + start, offset + end, float(score)),
            *plain_segments(weights[end:], offset + end)]


def test_segments_equal_repeated_search_and_take_linear_time():
    random = np.random.default_rng(9)
    for _ in range(300):
        weights = np.round(random.normal(size=random.integers(1, 25)), 6)
        got = toxicity.segments(weights)
        assert [s[:2] for s in got] == [s[:2] for s in plain_segments(weights)]
    begun = time.monotonic()
    assert len(toxicity.segments(np.tile([1.0, -2.0], 100_000))) == 100_000
    assert time.monotonic() - begun < 10


def test_toxic_passages_are_found_in_held_out_texts(spark, odd):
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("aeioulmnrst"), 5)) for _ in range(3000)]
    rows = []
    for i in range(900):
        text = random.choice(words, 80).tolist()
        if i % 4 == 0:  # made-up insults
            text[40:40] = random.choice(["grumbo", "snarfle", "blotchit"], 3).tolist()
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 700"))
    scored = toxicity.with_toxicity(table.where("doc_id >= 700"), model).collect()
    assert np.mean([(r["toxicity"].score >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.97
    passage = next(r for r in scored if r["toxic"] and r["toxicity"].passages)
    assert re.search("grumbo|snarfle|blotchit", passage["text"][slice(*passage["toxicity"].passages[0][:2])])
    assert all(r["toxicity"].score < 0.5 for r in toxicity.with_toxicity(odd, model).collect())
    nothing = toxicity.fit(table.limit(0))
    assert toxicity.with_toxicity(odd, nothing).where("toxicity.score >= 0.5").count() == 0


def made_up_texts(count, every, seed):
    """(id, text, toxic) rows: texts that share common words; one in ``every`` holds made-up insults."""
    random = np.random.default_rng(seed)
    common = ["the", "of", "and", "are", "in", "to", "is", "on"]
    words = ["".join(random.choice(list("aeioulmnrst"), 5)) for _ in range(3000)]
    rows = []
    for i in range(count):
        text = common + random.choice(words, 60).tolist()
        if i % every == 0:
            text[30:30] = random.choice(["grumbo", "snarfle", "blotchit"], 2).tolist()
        rows.append((i, " ".join(text), int(i % every == 0)))
    return rows


def test_only_copies_share_their_weight(spark):
    rows = made_up_texts(40, 4, 5)
    text = rows[1][1].split()
    copies = [(100 + i, " ".join(text[:60] + [f"new{i}"] + text[61:]), 0) for i in range(19)]
    table = spark.createDataFrame(rows + copies, "row long, text string, toxic int")
    marked = table.withColumn("marks", toxicity.arrow_function(toxicity._copy_marks, "array<long>")("text"))
    weights = dict(map(tuple, toxicity._copy_weights(marked).collect()))
    assert all(weights[i] == 1 for i in range(40) if i != 1)
    assert 0.8 < sum(weights[i] for i in (1, *range(100, 119))) < 2


def test_toxic_texts_are_found_from_few_labels(spark):
    table = spark.createDataFrame(made_up_texts(120, 6, 6), "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(table.where("doc_id >= 72"), toxicity.fit(table.where("doc_id < 72"))).collect()
    found = [r["toxicity"].score >= 0.5 for r in scored if r["toxic"]]
    flagged = [r["toxicity"].score >= 0.5 for r in scored if not r["toxic"]]
    assert np.mean(found) > 0.7 and np.mean(flagged) < 0.1


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-menu"><header>Top</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><div>We use cookies</div> on this site</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>&nbsp;line<br>goes on.<p>Second.<aside>Related things</aside>
<p>Third &lt;p&gt; &amp;amp;</p><section class="comments"><p>Nice post!</p></section></article>
<form>Name <input name="a>b"></form><footer>&copy; 2024</footer></body></html>"""


def test_main_text_keeps_the_article_only(spark):
    plain = f"<body><div>Menu</div><p>{'long text ' * 20}</p><p>{'more text ' * 20}</p><br><div></div></body>"
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>" * 1000), (5, plain), (6, "<script>x")],
                                 "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(rows).collect()}
    assert got[1] == "A & B\nFirst bold line goes on.\nSecond.\nThird <p> &amp;"
    assert got[2] == got[3] == got[4] == got[6] == ""
    assert ("long text " * 20).strip() in got[5] and html.unescape("&lt;") not in got[5]


def test_main_text_is_whole_without_article_tags():
    long = ("long text " * 20).strip()
    lines = ["A title", "By A. Writer", "1 May", "Paris", long, '<a href="/x">A linked paragraph</a>', long]
    page = "<body><ul><li><a href='/'>Home</a></li></ul>" + "".join(f"<p>{x}</p>" for x in lines) + (
        "<ul>" + "<li><a href='/'>More</a></li>" * 5 + "</ul><div class='footer'>Imprint</div></body>")
    assert main_text.main_text(page).split("\n") == [*lines[:5], "A linked paragraph", long]
    assert main_text.main_text("<nav>Menu</nav><h1>Short news</h1><p>Rain is due.</p>") == "Short news\nRain is due."


def test_names_that_only_contain_a_word_of_the_surroundings_stay():
    for opening in ('<div class="content with-sidebar">', '<article id="cookie-recipes">', '<main class="x"><p class="share-price">'):
        assert main_text.main_text(f"<body>{opening}Rain is due in the north.") == "Rain is due in the north."
    for name in ("cookie-notice", "siteFooter", "x ad-box", "comments_section"):
        assert main_text.main_text(f"<body><p>Rain is due.</p><div class='{name}'>Other words</div>") == "Rain is due."


def test_long_pages_take_linear_time():
    begun = time.monotonic()
    main_text.main_text("<p " * 100_000)
    assert main_text.main_text("<p>a</p>" * 100_000).count("a") == 100_000
    assert main_text.main_text("<p>a</p>" * 100_000 + f"<p>{'long text ' * 20}</p>").count("a") == 100_000
    assert time.monotonic() - begun < 20


def test_signatures_estimate_weighted_similarity():
    random = np.random.default_rng(3)
    a = {i: int(random.integers(1, 9)) for i in range(300)}
    b = {i: max(1, c + int(random.integers(-2, 3))) for i, c in a.items() if i > 20}
    similarity = sum(min(c, b.get(i, 0)) for i, c in a.items()) / sum(max(c, b.get(i, 0)) for i, c in a.items())
    runs = near_duplicates._mix(np.array([*a, *b], dtype=np.uint64))
    signed = near_duplicates.signatures(np.repeat([0, 1], [len(a), len(b)]), runs, np.array([*a.values(), *b.values()]),
                                        2, 10_000)
    assert abs((signed[0] == signed[1]).mean() - similarity) < 0.02


def test_duplicate_groups_match_brute_force(spark, odd):
    random = np.random.default_rng(4)
    texts = []
    for _ in range(25):
        base = random.choice([f"w{i}" for i in range(500)], 120).tolist()
        for edits in (0, 0, 1, 2, 3, 4, 6):
            words = list(base)
            for at in random.integers(0, 120, edits):
                words[at] = f"new{random.integers(10 ** 9)}"
            texts.append(" ".join(words))
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    bags = {}
    for key, text in rows:
        words = text.split()
        bags[key] = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    group = {k: k for k in bags}
    for a, b in itertools.combinations(bags, 2):
        shared = sum((bags[a] & bags[b]).values())
        if shared >= 0.8 * (bags[a].total() + bags[b].total() - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    both = odd.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    got = dict(map(tuple, near_duplicates.duplicate_groups(both).collect()))
    assert {k: got[k] for k in group} == group
    # Equal words are equal texts, whatever the white space between them.
    first = {11: 3, 13: 12}
    assert [got[i] for i in range(len(ODD))] == [first.get(i, i) for i in range(len(ODD))]
    assert near_duplicates.duplicate_groups(odd.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(None, a), (None, b), (7, b), (5, b), (3, c), (3, c), (3, "another text of the same key"), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter(
        [(None, a), (5, b), (3, c), (3, "another text of the same key"), (None, None)])


def test_entropies_and_likeness():
    data = np.frombuffer(os.urandom(200) + b"abcabc" * 30, dtype=np.uint8)
    for i, level in enumerate(fingerprints.window_entropies(data)):
        shares = np.unique(data[i:i + 64], return_counts=True)[1] / 64
        assert abs(-(shares * np.log2(shares)).sum() / 6 * 1000 - level) <= 1.01
    maker = fingerprints.Fingerprinter(list(range(1001)))
    text = " ".join(map(str, range(5000)))
    whole, edited, other, empty = maker.digest([text, text[:15_000] + "x" * 5000, "".join(map(chr, range(200, 9000))), ""])
    assert fingerprints.likeness(whole, whole) == 1 and fingerprints.likeness(whole, edited) > 0.5
    assert fingerprints.likeness(whole, other) < 0.1 and fingerprints.likeness(whole, empty) == 0
    assert maker.digest(["short", text, "short"]) == [maker.digest(["short"])[0], whole, maker.digest(["short"])[0]]


def test_short_texts_resemble_their_edited_copies():
    maker = fingerprints.Fingerprinter(list(range(1001)))
    text = "The ferry to the outer islands leaves at nine and returns before the evening tide."
    for whole in (text, text[:40], text * 2):
        a, b, c = maker.digest([whole, whole[:-5] + "flood", "Quarterly budget figures were published on Monday without comment."])
        assert fingerprints.likeness(a, b) > 0.4 and fingerprints.likeness(a, c) < 0.2


def test_next_texts_follow_in_descending_order(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_TOGETHER", 7)
    rows = [(i * i, f"text {i}") for i in range(50)]
    got = {r["id"]: r["next_text"] for r in fingerprints.with_next_text(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {key: rows[i - 1][1] for i, (key, _) in enumerate(rows)}


def test_mix_reaches_its_targets_and_repeats(spark, odd):
    rows = [(i, "a b c  d" * (1 + i % 5), [None, "b", "B", "é"][min(i % 8, 3)]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mixing.with_copies(table).cache()
    for row in got.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                         F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(row["taken"] / row["target"] - 1) < 0.1 and row["target"] <= 3 * row["size"] + 1e-6
    assert got.agg(F.max("copies")).first()[0] <= 3
    assert got.where(F.col("size") != F.size(F.split(F.trim("text"), r"[ \t\n\x0B\f\r]+"))).count() == 0
    assert sorted(got.select("doc_id", "copies").collect()) == sorted(
        mixing.with_copies(table.repartition(5)).select("doc_id", "copies").collect())
    assert mixing.mix(table).count() == got.agg(F.sum("copies")).first()[0]
    unnamed = mixing.with_copies(spark.createDataFrame(
        [(None if i % 2 else 7, f"a b {i}", "xyz"[i % 3]) for i in range(3000)], "doc_id long, text string, source string"))
    for row in unnamed.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(row["taken"] / row["target"] - 1) < 0.1
    assert mixing.with_copies(odd).count() == len(ODD) and mixing.mix(odd.limit(0)).count() == 0
