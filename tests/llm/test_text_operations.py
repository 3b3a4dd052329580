"""Corpus operations against brute-force versions, round trips and held-out accuracy.

The rows are made up for these tests: nulls, empty and very long texts, ties and repeated rows.
"""

from __future__ import annotations

import collections
import hashlib
import json
import os
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rdfloom.llm import exact_dedup, fingerprints, language, main_text, mixing, pieces, sharding, simhash, token_counts, tool_calls
from rdfloom.llm.components import connected_components

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong potions near old castle gates".split()
LONG = " ".join(WORDS[i * i % 17] + str(i % 101) for i in range(30_000))
TEXTS = [
    None, "", " \t\n", "one", "one", " o n\te ", "One two", LONG, LONG + " end", "a▁b  c ", "é" * 300, "<|endoftext|> x<|endoftext|>", "\U0001f600 ok\r\n",
    *[" ".join(WORDS[(i + k) % 17] for k in range(40 + i % 3)) for i in range(12)],
]
SCHEMA = "doc_id long, text string, lang string, source string, row string, place int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under ids with gaps, with extra columns whose names the operations use themselves."""
    rows = [(7 * i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "r", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """The same with a repeated row and two rows without an id."""
    more = [(7, "", None, None, "r", 1), (None, "one", None, None, None, None), (None, None, None, None, None, None)]
    return docs.unionByName(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.TOKENIZER)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {7 * i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_pieces_equal_the_library_without_dropout_and_always_decode(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs, path, dropout=0.0).collect()}
    assert all(plain[7 * i] == library.encode(t or "") for i, t in enumerate(TEXTS) if "▁" not in (t or ""))
    for seed in (1, 2):
        varied = pieces.encode_pieces(docs, path, dropout=0.3, seed=seed)
        assert {r.doc_id: r.text for r in pieces.decode_pieces(varied, path).collect()} == {7 * i: t or "" for i, t in enumerate(TEXTS)}
    other = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs, path, dropout=0.3, seed=1).collect()}
    assert other[7 * 7] != plain[7 * 7] and other != {r.doc_id: r.pieces for r in varied.collect()}


def test_encoded_documents_decode_to_their_texts(docs, spark, scratch, tokenizer_dir):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = pieces.encode_documents(spark, scratch, tokenizer_dir).collect()
    assert {r.doc_id: r.text_sha256 for r in found} == {7 * i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}


def test_dropout_varies_words_within_and_between_texts(tokenizer_dir):
    model = pieces.PieceModel(os.path.join(tokenizer_dir, pieces.MODEL))
    encode = pieces.PieceEncoder(model, dropout=0.3).encode
    cuts = collections.Counter()
    for i in range(50):
        ids = encode("international\n" * 20 + str(i)).tolist()
        assert ids == encode("international\n" * 20 + str(i)).tolist()
        ends = [-1, *(k for k, x in enumerate(ids) if model.texts[x] == b"\n")]
        found = [tuple(ids[a + 1 : b]) for a, b in zip(ends[1:], ends[2:])]
        assert len(set(found)) > 4
        cuts.update(found)
    assert len(cuts) > 20
    assert encode("x" * 70 + "international" * 9).tolist() != pieces.PieceEncoder(model, dropout=0.0).encode("x" * 70 + "international" * 9).tolist()


@pytest.mark.parametrize("first_bytes, growth", [(64, 16), (1, 2)])
def test_exact_groups_equal_brute_force(docs, first_bytes, growth):
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), 7 * i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = exact_dedup.exact_groups(docs, first_bytes=first_bytes, growth=growth).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_simhash_equals_its_definition_and_components_brute_force(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {7 * i: (p, 7 * component[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("limit", [1000, 16])
def test_covering_finds_every_link_also_in_divided_buckets(spark, limit):
    draw = np.random.default_rng(5)
    bases = [int(x) for x in draw.integers(0, 1 << 62, 12)]
    values = sorted({b ^ sum(1 << int(i) for i in draw.choice(64, k, replace=False)) for b in bases for k in range(7) for _ in range(4)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bucket_limit=limit)
    root = {r.node: r.root for r in connected_components(links).collect()}
    label = {v: v for v in signed}
    for _ in range(20):
        label = {a: min(label[b] for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= 4) for a in signed}
    assert {v: root.get(v, v) for v in signed} == label


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.sql("SELECT 900L AS a, 900L AS b UNION ALL SELECT NULL, 5L"))
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 301)}


@pytest.mark.parametrize("count", [1, 2, 5, 97, 5000])
def test_feistel_is_a_shuffle(spark, count):
    places = [r[0] for r in spark.range(count).select(sharding.feistel(F.col("id"), count)).collect()]
    assert sorted(places) == list(range(count)) and (count < 97 or places != sorted(places))


def test_shards_are_even_gapless_and_reproducible(odd):
    first, again = (sharding.shuffled_shards(o.select("doc_id", "text"), ["doc_id", "text"], 5) for o in (odd, odd.repartition(7)))
    rows = first.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again.collect()), key=str)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_estimate_weighted_similarity(spark):
    draw = np.random.default_rng(3)
    pairs = []
    for i in range(150):
        a = [f"w{x}" for x in draw.zipf(1.5, 200) % 500]
        b = a[: int(draw.integers(0, 200))] + [f"w{x}" for x in draw.zipf(1.5, 60) % 500]
        pairs.append((i, " ".join(a), " ".join(b)))
    one, two = (
        fingerprints.weighted_fingerprints(spark.createDataFrame([(p[0], p[k]) for p in pairs], "id long, text string"), ["id"]).withColumnRenamed("fingerprint", f"f{k}")
        for k in (1, 2)
    )
    near = {r.id: r.near for r in one.join(two, "id").select("id", fingerprints.likeness("f1", "f2").alias("near")).collect()}
    errors = []
    for i, a, b in pairs:
        x, y = collections.Counter(a.split()), collections.Counter(b.split())
        errors.append(near[i] - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.11


def test_equal_texts_have_equal_fingerprints(odd):
    found = fingerprints.weighted_fingerprints(odd, ["doc_id", "text"]).collect()
    assert len(found) == odd.count()
    by_words = collections.defaultdict(set)
    for r in found:
        by_words[" ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))].add(r.fingerprint)
    assert all(len(f) == 1 for f in by_words.values()) and all(len(r.fingerprint) == 256 for r in found)


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), None if i % 9 == 0 else f"s{i * i % 7}") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    sizes = collections.Counter()
    taken, target = collections.Counter(), {}
    for r in mixed:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 2
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while free:
        level = (1.5 * sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in full} or {s: weight[s] * level for s in free}
        free = free - full if full else set()
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.005 * want[s] for s in order)


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_languages(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1").withColumn("declared", F.lit(None).cast("string"))
    found = language.identify(held_out, model, ["doc_id", "lang"], "text", "declared", "source").collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.97


def test_rare_languages_are_learnt(spark):
    rows = [(f"common text {i}", "en") for i in range(3000)] + [(f"text without a label {i}", None) for i in range(1000)]
    rare = ["da", "fi", "hu", "is", "pl", "sv"]
    labelled = spark.createDataFrame(rows + [(f"rare text {lang}", lang) for lang in rare], "text string, lang string")
    assert language.fit_languages(labelled, sample_rows=50).languages == tuple(sorted(["en", *rare]))


def test_language_of_pages_in_character_references(spark, scratch):
    texts = {"ru": "Привет мир, это русский текст", "el": "Καλημέρα κόσμε, αυτό είναι κείμενο", "en": "Hello world, this is a text"}
    docs = [(i, t, lang, None) for i, (lang, t) in enumerate(texts.items())]
    pages = [(i, None, f"<p>{''.join(f'&#{ord(c)};' for c in t)}</p>") for i, t in enumerate(texts.values())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = language.identify_corpus(spark, scratch).where("page_id IS NOT NULL").collect()
    assert {r.page_id: (r.language, r.accepted) for r in found} == {i: (lang, True) for i, lang in enumerate(texts)}


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header>Top</header><nav><a>Menu</a></nav>
<div class="ad">Buy<div>now</div></div><article><h1>A  title</h1><p>Fish &amp; chips<br>are <b>good</b>.<p>End.<aside>More</aside></article>
<div id="comments"><p>First!</p></div><footer>&copy;</footer></body>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "A title\nFish & chips are good.\nEnd."
    body = "<p>" + "A paragraph that is long enough to be the text. " * 3 + "</p><p>And its end.</p>"
    unmarked = f"<div>Home</div>{'<div></div>' * 5}{body}{'<div></div>' * 5}<div>Imprint</div>"
    assert main_text.main_text(unmarked).split("\n")[1:] == ["And its end."]
    assert [main_text.main_text(x) for x in (None, "", "<p>", "hi", "<div class=ad>x<article>y")] == ["", "", "", "hi", "y"]


def test_main_text_beside_marked_cards():
    text = "A paragraph of the text that no mark surrounds, long enough to be found. " * 4
    cards = "<article><h3>Other page</h3><p>Read on.</p></article>" * 3
    assert main_text.main_text(f"<div><p>{text}</p><p>{text}</p></div><div>{cards}</div>") == f"{text.strip()}\n{text.strip()}"
    short = f"<div>Home</div><article><p>Brief.</p>{'<div></div>' * 5}<p>End.</p></article><div>{text}</div>"
    assert main_text.main_text(short) == f"Brief.\nEnd.\n{text.strip()}"


def test_main_text_keeps_titles_and_short_paragraphs():
    text = "A paragraph that is long enough to be the text. " * 3
    menu = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(5))
    advert = '<div class="ad">Buy</div>'
    page = f"""<ul>{menu}</ul><div><div><div><div>Title</div></div></div></div><div><div><div><p>{text}</p></div></div></div>{advert}
    <p>Short.</p>{advert}{advert}<div><div><p>{text}</p></div></div>{'<div></div>' * 3}<p>Near.</p>{'<div></div>' * 5}<p>Far.</p>"""
    assert main_text.main_text(page).split("\n") == ["Title", text.strip(), "Short.", text.strip(), "Near."]


@pytest.mark.parametrize(
    "before, after",
    [
        ('<div class="content no-sidebar">', "</div>"), ('<div class="with-sidebar">', "</div>"), ('<article class="post has-sidebar">', "</article>"),
        ('<div id="social-history">', "</div>"), ('<form action="/"><input name="q"><select><option>Any</select>', "</form>"),
        ('<p class="ad">Buy', ""), ('<ul><li class="social">x<ul><li>y<li>z</ul><li>', "</ul>"), ('<div class="share"><form>', "</form></div>"),
    ],
)
def test_main_text_in_boxes_with_misleading_names(before, after):
    text = "A sentence of the article that goes on for a while, as they do. " * 4
    page = f"""<body><nav><a href="/">Home</a></nav>{before}<p>{text}</p><div class="ad">Buy now</div><p>{text}</p>{after}
    <div id="comments"><p>First!</p></div><footer>Imprint</footer></body>"""
    assert main_text.main_text(page).split("\n") == [text.strip()] * 2


def test_main_text_of_pages_without_any():
    assert main_text.main_text('<nav><a href="/">Home</a></nav><div class="cookie-notice">' + "We use cookies. " * 9 + "</div>") == ""


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}
    calls = [("x", "add", '{"a": 1}'), ("y", "add", '{"b": true, "a": "1"}')]
    rows = [
        (1, 3, "tool", "two", None, "y"), (1, 1, "tool", "early", None, "x"), (1, 2, "assistant", None, calls, None), (1, 0, "user", "hi", None, None),
        (1, 4, "assistant", "", [("x", "none", "{")], None), (None, None, "tool", "lost", None, "x"),
    ]
    schema = "conv_id long, turn long, role string, text string, calls array<struct<id string, name string, arguments string>>, answers string"
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), tools).collect()
    events = [(r.kind, r.call_id, r.status) for r in sorted((r for r in found if r.conv_id), key=lambda r: r.position)]
    assert events == [
        ("message", None, "said"), ("message", None, "said"), ("call", "x", "answered"), ("result", "x", "linked"), ("call", "y", "answered"),
        ("result", "y", "linked"), ("message", None, "said"), ("call", "x", "repeated"),
    ]
    by_call = {(r.call_id, r.status): r for r in found if r.kind == "call"}
    assert by_call["x", "answered"].record == '{"arguments":{"a":1},"id":"x","name":"add","type":"call"}'
    assert by_call["y", "answered"].errors == ["$.a: not of type integer", "$.b: unknown"]
    assert by_call["x", "repeated"].errors == ["$: not JSON"]
    assert [(r.status, json.loads(r.record)["content"]) for r in found if r.conv_id is None] == [("orphan", "lost")]


def test_tool_calls_as_models_write_them(spark):
    # Made up for the test: broken numbers, half a surrogate pair, an argument of 300,000 letters.
    limits = {"type": ["integer", "null"], "minimum": 1, "maximum": 9}
    text = {"anyOf": [{"type": "string", "pattern": "^a", "minLength": 2}, {"type": "array", "items": {"enum": [1, True]}, "uniqueItems": True}]}
    tools = {"t": {"type": "object", "properties": {"n": limits, "s": text}}}
    long = "a" * 300_000
    wrong = {
        '{"n": null}': 0, '{"n": 5.0}': 0, '{"n": 0}': 1, '{"n": 10}': 1, '{"n": "5"}': 1, '{"n": 1e999}': 1, '{"s": "a\\ud800"}': 0, '{"\\ud800": 1}': 0,
        '{"s": "ba"}': 1, '{"s": "a"}': 1, '{"s": [1, true]}': 0, '{"s": [1, 1]}': 1, '{"s": [2]}': 1, json.dumps({"s": long}): 0, "": 0, "[": 1, "[" * 100_000: 1,
    }
    rows = [(i, 0, "assistant", None, [(str(i), "t", a)], None, "x") for i, a in enumerate(wrong)]
    schema = "conv_id long, turn long, role string, text string, calls array<struct<id string, name string, arguments string>>, answers string, place string"
    chats = spark.createDataFrame(rows, schema)
    found = {r.conv_id: r for r in tool_calls.link_tool_calls(chats, tools).where("kind = 'call'").collect()}
    assert [len(found[i].errors) for i in range(len(wrong))] == [*wrong.values()]
    assert all(json.loads(r.record)["id"] == str(i) for i, r in found.items())
    assert json.loads(found[13].record)["arguments"] == {"s": long}
    assert tool_calls.link_tool_calls(chats.limit(0), tools).count() == 0
    with pytest.raises(ValueError, match="dependentRequired"):
        tool_calls.link_tool_calls(chats, {"t": {"properties": {"a": {"dependentRequired": {}}}}})


def test_repeated_texts_count_once_in_the_language_sample(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "map_batches", lambda df, *rest: drawn.append(df) or df.where("false").selectExpr("lang", "binary('') counts"))
    rows = spark.range(20_000).selectExpr("'the same text' text", "'en' lang").unionByName(spark.range(500).selectExpr("concat('text ', id) text", "'en' lang"))
    language.fit_languages(rows, sample_rows=50)
    assert 0 < drawn[0].count() < 100


def test_odd_and_empty_tables(odd, tokenizer_dir):
    model = language.fit_languages(odd)
    runs = [
        lambda d: token_counts.count_tokens(d, os.path.join(tokenizer_dir, token_counts.TOKENIZER)),
        lambda d: pieces.encode_pieces(d, os.path.join(tokenizer_dir, pieces.MODEL)),
        exact_dedup.exact_groups,
        simhash.near_duplicates,
        mixing.mix_sources,
        lambda d: language.identify(d, model, ["doc_id"], "text", "lang", "source"),
        lambda d: main_text.extract_main_text(d.withColumnRenamed("text", "html")),
        lambda d: sharding.shuffled_shards(d.select("doc_id", "text"), ["doc_id", "text"]),
        lambda d: fingerprints.weighted_fingerprints(d, ["doc_id"]),
    ]
    for run in runs:
        assert run(odd).count() == odd.count()
        assert run(odd.where("false")).count() == 0
    assert language.fit_languages(odd.where("false")).languages == ()


def test_words_side_by_side_are_cut_like_single_ones(tokenizer_dir, monkeypatch):
    encoder = pieces.PieceEncoder(pieces.PieceModel(os.path.join(tokenizer_dir, pieces.MODEL)), dropout=0.3)
    texts = [t for t in TEXTS if t != LONG] + ["ab" * 400, " \n  x\n ", " " * 90]
    together = encoder.encode_all(texts)
    monkeypatch.setattr(pieces, "_LONGEST_ROW", 0)
    assert [t.tolist() for t in together] == [encoder.encode(t).tolist() for t in texts]
