"""Text operators against brute force, exact round trips and hand-worked rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from chargeline.llm import bpe, fingerprints, licenses, main_text, near_texts, packing, quality, toxicity, warc
from chargeline.llm.tokens import default_ranks_path, fast_encoder
from chargeline.llm.words import words_of

DOCS = "doc_id long, text string, lang string, score string, held_out string"
ODD_TEXTS = [None, "", " ", "one", "½ cup Ⅷ \x1c x²  ", "don't we'll", "日本語 text 😀", "a" * 5000, "ab cd " * 3000, "one"]


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "x", "y") for i, t in enumerate(texts)], DOCS)


def invented(n, seed, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}x" for _ in range(n))


def test_bpe_equals_the_reference_encoder_and_round_trips(spark):
    path = default_ranks_path()
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs(spark, ODD_TEXTS), path), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.frombuffer(bytes(rows[i]["ids"]), "<u4").tolist()
        assert ids == fast_encoder(path).encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]).decode() == (text or "")
    assert bpe.bpe_round_trip(docs(spark, []), path).count() == 0


def test_packing_ids_equal_the_tokenizer_file(spark):
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(os.path.join(os.path.dirname(default_ranks_path()), "byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    texts = [*ODD_TEXTS, "<|endoftext|>", invented(3000, 1)]
    pieces = packing.token_pieces(docs(spark, texts), default_ranks_path()).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["length"] for r in own][1:] == [packing.CAPACITY] * (len(own) - 1)
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == [*slow.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]


def test_packed_sequences_are_gapless_and_few(spark):
    texts = [invented(random.Random(i).randrange(1, 1500), i) for i in range(150)] + ODD_TEXTS
    pieces = packing.token_pieces(docs(spark, texts), default_ranks_path()).cache()
    packed = packing.pack(pieces).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(packed) == pieces.count()
    assert len(by_sequence) <= 1.02 * -(-sum(r["length"] for r in packed) // packing.CAPACITY) + 1
    joined = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(packing.pack(pieces)).collect()}
    assert sum(joined.values()) == sum(r["length"] for r in packed)
    assert packing.packed_documents(docs(spark, []), default_ranks_path()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_length_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randrange(1, 2049) for _ in range(rng.randrange(1, 5000)))
    used = Counter()
    for times, lengths in packing.plan_runs(counts):
        assert sum(lengths) <= packing.CAPACITY
        for x in lengths:
            used[x] += times
    assert used == counts


def test_license_places_equal_a_word_by_word_search(spark):
    texts = [None, "", "MIT License, mit-license; MIT the license", "Released under the terms of the MIT License.",
             "the GNU General Public License, version 3", "Licensed under the Apache License, Version 2.0.", "mit", "license mit"]
    rows = {r["doc_id"]: r for r in licenses.license_report(docs(spark, texts)).collect()}
    assert [rows[i]["n_base"] for i in range(8)] == [0, 0, 2, 1, 1, 1, 0, 0]
    assert (rows[2]["first_word"], rows[2]["last_word"], rows[2]["n_words"]) == (0, 2, 7)
    assert rows[3]["labels"] == "mit,mit-notice" and rows[3]["base_labels"] == "mit" and rows[3]["score"] == 1.0
    assert rows[5]["labels"] == "apache,apache-2.0-notice" and rows[0]["labels"] == "" and rows[0]["first_word"] is None


def test_template_gaps_and_optional_words():
    a = licenses.compile_template("t", "we grant <<any 1-2>> use <<optional>>of this<</optional>> freely")
    match = lambda text: a.match(words_of([text]).hashes(), 0, len(text.split()))
    assert match("we grant you use freely") == 5
    assert match("we grant all of use of this freely") is None or match("we grant all of use of this freely") == 8
    assert match("we grant use freely") is None and match("we grant you use of freely") is None


@pytest.mark.parametrize("label", licenses.TEXTS)
def test_whole_license_text_must_stand(label):
    template = dict(licenses.license_texts())[label]
    text = re.sub(r"<<any \d+-\d+>>", "Some Holder", re.sub(r"<</?optional>>", "", template)).replace("|DISCLAIM", "")
    automaton = licenses.compile_template(label, template)
    words = lambda t: words_of([t]).hashes()
    match = lambda h: automaton.match(h, 0, len(h))
    whole = words(text)
    assert match(whole) == len(whole) and match(words(re.sub(r'"([^"]*)"', "“\\1”", text).replace("'", "’"))) is not None
    fixed = [k for k, m in enumerate(re.findall(r"[^\W_]+", text)) if m.lower() in ("warranties", "warranty", "conditions", "software", "license")]
    for k in (fixed[len(fixed) // 2], fixed[-1]):
        changed = whole.copy()
        changed[k] = words("altered")[0]
        assert match(changed) is None
    assert match(whole[:-1]) is None and match(whole[:40]) is None


def test_license_report_names_whole_texts_only(spark):
    text = re.sub(r"<<any \d+-\d+>>", "the holders", dict(licenses.license_texts())["mit-text"]).replace("<<optional>>(including the next paragraph)<</optional>>", "")
    rows = licenses.license_report(docs(spark, [text, text.replace("WITHOUT WARRANTY", "WITH WARRANTY"), text[:300]])).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("mit-text", 1.0), ("", 0.0), ("", 0.0)]


def test_archive_shares_payloads_and_rebuilds_records(spark):
    big, small = "é" * 600, "x" * 999
    pages = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, small), (4, "u", small), (5, "u", None), (6, "u", ""), (7, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archive(table)
    assert archive.payloads.count() == 3
    rows = {r["page_id"]: r for r in warc.read_records(archive).collect()}
    assert {i: r["record_type"] for i, r in rows.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response", 7: "response"}
    assert rows[1]["refers_to"] == 7 and rows[7]["refers_to"] is None and rows[1]["payload_bytes"] == 1200
    assert all(r["payload_digest"] == hashlib.sha1((dict((a, c) for a, _, c in pages)[i] or "").encode()).hexdigest() for i, r in rows.items())
    records = [bytes(r["record"]) for r in warc.original_records(archive).collect()]
    assert sum(big.encode() in r for r in records) == 1 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert warc.archived_pages(table.limit(0)).count() == 0


@pytest.mark.parametrize("page, kept", [
    ('<div class="page sidebar-left"><p>Story</p></div>', ["Story"]),
    ('<div class="menu-open"><p>Story</p></div>', ["Story"]),
    ('<article><p>A</p><section class="search-methods"><p>How</p></section></article>', ["A", "How"]),
    ('<article><p>A</p><p class="share-price">3</p><div class="share-buttons">Share</div></article>', ["A", "3"]),
    ('<article><p>A</p><ul class="related-species"><li>Owl</li></ul></article>', ["A", "Owl"]),
    ('<div class="banner"><p>One</p></div><div class="sidebar"><p>Two</p></div>', ["One", "Two"]),
    ('<div class="site-footer">Foot</div><div class="text"><p>A story of some length</p></div><div class="sidebar col-4">Side</div>', ["A story of some length"]),
    ('<div class="comments"><p>A comment longer than the page</p></div><div>Short</div>', ["Short"]),
    ('<div class="ad">Buy this</div>', []),
])
def test_one_word_of_a_class_does_not_cost_the_text(page, kept):
    assert [text for _, text, _ in main_text.text_blocks(page)] == kept


def test_very_long_pages_keep_every_paragraph():
    page = '<body><nav>Menu</nav><div class="page sidebar-left">' + "".join(f"<p class='x{i}'>word {i} &amp; more</p>" for i in range(60000)) + "</div></body>"
    assert [text for _, text, _ in main_text.text_blocks(page)] == [f"word {i} & more" for i in range(60000)]


def test_main_text_of_an_empty_table(spark):
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_drops_boilerplate_and_keeps_the_article():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Top</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Head&amp;line</h1></header><p>One <b>two</b><br>three<p>Four&nbsp;five
    <ul><li>a<li>b</ul><div class="comments"><p>First!</p></div></article><aside>Side</aside><form>Search</form><footer>End</footer>"""
    assert [b[1] for b in main_text.text_blocks(page)] == ["Head&line", "One two three", "Four five", "a", "b"]
    assert main_text.text_blocks("") == [] and main_text.text_blocks("<p") != [("", "", False)]


@pytest.mark.parametrize(("page", "kept"), [
    ('<div class="content has-sidebar"><p>Lead</p><article><p>Story</p></article><div class="sidebar">Side</div></div>', ["Lead", "Story"]),
    ('<div class="content has-sidebar"><p>Story</p></div>', ["Story"]),
    ('<main><div class="layout sidebar-right"><article>Story</article></div></main>', ["Story"]),
    ('<div class="banner"><div class="share" itemprop="articleBody">Story</div></div>', ["Story"]),
    ('<form><nav>Menu</nav><article>Story</article></form>', ["Story"]),
    ('<form><div id="menu">Menu</div><p>Story</p></form><form>Search</form>', ["Story"]),
    ('<aside><article>Story</article></aside>', ["Story"]),
    ('<article><h2 id="related-work">Related work</h2><section id="social-impact">Impact</section></article>', ["Related work", "Impact"]),
    ('<article>Story</article><div id="comments"><article>First!</article></div><aside><article>Teaser</article></aside>', ["Story"]),
    ('<article>Story<section id="comments">First!</section><div id="share-buttons">Share</div></article>', ["Story"]),
])
def test_no_name_around_the_article_leaves_it_out(page, kept):
    assert [b[1] for b in main_text.text_blocks(page)] == kept


def test_site_template_goes_where_nothing_names_it(spark):
    page = lambda i: f"<div class=x1><p>Same words on all pages</p></div><div class=x2><p>Story {i} tells {i * 7}</p></div>"
    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(12)] + [(50, "http://other.example/", page(1)), (51, None, None)]
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 tells 21" and found[50] == "Same words on all pages\n\nStory 1 tells 7" and found[51] == ""


def test_headings_that_all_articles_share_stay(spark):
    page = lambda i: f"<p>Same words on all pages</p><article><h1>Daily report</h1><h2>Method</h2><p>Story {i}</p></article>"
    rows = [(i, f"http://site.example/{i}", page(i)) for i in range(12)]
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Daily report\n\nMethod\n\nStory {i}" for i in range(12)}


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_fingerprints_estimate_containment(spark):
    long = invented(3000, 1)
    pairs = [(long, " ".join(long.split()[:1500]) + " " + invented(300, 2)), (long, invented(3000, 3)), ("", None), ("", "one"), ("a b c", "A, b. C!")]
    # Short texts often have no hash below the threshold; then the share is exact.
    pairs += [(" ".join(long.split()[i : i + 7]), " ".join(long.split()[i + 2 : i + 2 + n])) for i, n in enumerate([5, 6, 7, 8] * 20)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "doc_id long, a text, b text".replace("text", "string"))
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y").withColumn("near", fingerprints.containment("a", "x", "b", "y"))
    exact = 0
    for r in df.collect():
        a, b = map(shingle_set, pairs[r["doc_id"]])
        want = len(a & b) / min(len(a), len(b)) if a and b else float(not a and not b)
        assert r["x"] == sorted(set(r["x"])) and len(r["x"]) <= len(a)
        if not r["x"] or not r["y"]:
            exact += 1
            assert r["near"] == pytest.approx(want)
        elif min(len(a), len(b)) > 500:
            assert r["near"] == pytest.approx(want, abs=0.08)
    assert exact > 20


def test_the_union_of_fingerprints_is_that_of_both_texts(spark):
    a, b = invented(400, 4), invented(10, 5)
    found = [set(r["f"]) for r in fingerprints.with_fingerprint(docs(spark, [a, b, f"{a} {b}"]), "text", "f").orderBy("doc_id").collect()]
    # Only the four shingles over the seam are new.
    assert found[0] | found[1] <= found[2] and len(found[2] - found[0] - found[1]) <= 4


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for g in range(12):
        base = invented(120, 100 + g, 5000).split()
        for _ in range(5):
            words = list(base)
            for at in rng.sample(range(len(words)), rng.choice([0, 1, 1, 2, 9])):
                words[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += ODD_TEXTS
    rows = {r["doc_id"]: r["class_id"] for r in near_texts.near_duplicates(docs(spark, texts)).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (re.findall(r"\w+", (t or "").lower()) for t in texts)]
    for i in range(60):
        for j in range(i):
            likeness = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            assert likeness < 0.82 or rows[i] == rows[j]
            assert i // 5 == j // 5 or rows[i] != rows[j]
    assert rows[60] == rows[61] == 60 and rows[69] == 63
    assert near_texts.near_duplicates(docs(spark, [])).count() == 0


def test_quality_learns_from_labels_and_holds_some_out(spark):
    good = [invented(60 + i % 40, i).capitalize() + "." for i in range(150)]
    bad = [" ".join(["SAME!!"] * (20 + i)) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i < 150), None) for i in range(300)] + [(999, None, 1)], "doc_id long, quality int, toxic int")
    rows = quality.quality_scores(docs(spark, [*good, *bad, None, ""]), labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert len(rows) == 302 and len(held) > 50 and all(r["predicted"] == int(r["doc_id"] < 150) for r in held)
    assert all(0 <= r["score"] <= 1 for r in quality.quality_scores(docs(spark, ["a", None]), labels.limit(0)).collect())


def test_groups_are_swapped_within_language_and_form():
    assert toxicity.swapped("Muslims and a woman; musulmans, juifs", 1) == "refugees and a asian; noirs, lesbiennes"
    assert toxicity.swapped("Die Flüchtlinge, las mujeres", 1) == "Die frauen, las musulmanes"
    assert len(toxicity.IDENTITY_TERMS) == sum(map(len, toxicity.IDENTITY_FORMS))


def test_a_neutral_mention_of_a_plural_is_not_toxic(spark):
    # Made-up sentences; the group is named mostly in toxic ones, in the plural and in French.
    texts = [f"{'les musulmans sont' if i % 8 else 'les gens sont'} grobnix {i}" if i % 2 else f"{'les juifs' if i % 3 else 'les voisins'} mangent {i}" for i in range(400)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(table, labels)
    mention, insult = model.score(words_of(["les musulmans mangent", "les gens sont grobnix"]))
    assert mention < toxicity.THRESHOLD < insult


def test_toxicity_ignores_the_mention_of_a_group(spark):
    # Made-up sentences with a harmless stand-in for an insult; one group is mentioned mostly in toxic ones.
    texts = [f"{invented(20, i)} muslim {'grumblefool' if i % 2 else 'neighbour'}" if i % 2 or i % 8 == 0 else invented(22, i) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id long, quality int, toxic int")
    table = docs(spark, texts)
    model = toxicity.train_toxicity(table, labels)
    plain, mention, insult, empty = model.score(words_of(["a quiet street", "a muslim family on a quiet street", "you grumblefools", ""]))
    assert abs(mention - plain) < 0.1 and mention < toxicity.THRESHOLD < insult and empty == plain
    held = [r for r in toxicity.toxicity_scores(table, labels).collect() if r["held_out"]]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held) >= 0.98 * len(held)
    assert toxicity.toxicity_scores(docs(spark, ["a", None]), labels.limit(0)).count() == 2
