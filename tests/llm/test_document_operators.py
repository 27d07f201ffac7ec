"""Operators on documents, against brute force on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pageland.config import new_work_dir
from pageland.llm import (
    best_fit_pack,
    exact_dedup,
    language_id,
    length_buckets,
    maxent_lm,
    ngram_join,
    quality_rules,
    secret_crf,
    source_mix,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, turns int, digest string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_texts() -> list[str | None]:
    """Made-up texts: random words, near copies, odd white space, a very long text, nothing at all."""
    draw = random.Random(5)
    words = ["stone", "river", "Ärger", "maison", "the", "of", "and", "niño", "x1y2", "end."]
    sentence = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", ",", "s"]) for _ in range(n))
    texts: list[str | None] = [sentence(draw.randrange(3, 120)) for _ in range(60)]
    base = sentence(150).split(" ")
    for at in range(12):
        copy = list(base)
        copy[10 * at] = f"changed{at}"
        texts.append(" ".join(copy))
    texts += [texts[0], f" {texts[0]}\n", texts[1].replace(" ", "\t\t"), None, "", " \n ", "12 34", "a", "a b", "z" * 30_000]
    # A made-up token, not a real credential.
    texts += [sentence(9000), 'set token = "0123456789abcdef0123456789abcdef01234567", then go', "line one\nline one\nline one\n\n"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    langs, sources = ["en", "de", None], ["b", "a", None, "B"]
    rows = [(i, t, langs[i % 3], sources[i % 4], len(t or ""), "r", 1, "d") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def odd_tables(spark, docs):
    """No rows; a row of nulls and a repeated row beside others; nothing but nulls."""
    nulls = spark.createDataFrame([(None,) * 8] * 2, SCHEMA)
    return [docs.limit(0), docs.unionAll(nulls).unionAll(docs.filter("doc_id = 3")), nulls]


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append(i)
    for row in exact_dedup.exact_copies(docs, salts=2).collect():
        body = re.sub(r"[\x20\x09-\x0D]", "", texts[row["doc_id"]])
        keep = min(groups[body], key=lambda i: (-len(texts[i]), i))
        digest = hashlib.sha256(body.encode()).hexdigest()
        assert row[1:] == (keep, len(groups[body]), row["doc_id"] == keep, digest)
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)


def test_source_mix(docs, texts):
    rows = source_mix.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] in {k * r["size"] for k in range(4)} for r in rows)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())
    of = dict(docs.select("doc_id", "source").collect())
    total, caps, weights = sum(sizes.values()), Counter(), {"B": 1, "a": 2, "b": 3, None: 1}
    for i, n in sizes.items():
        caps[of[i]] += 3 * n
    level = max(x / 100 for x in range(0, 100 * total, 50) if sum(min(caps[s], w * x / 100) for s, w in weights.items()) <= total)
    for source, weight in weights.items():
        mine = [r for r in rows if of[r["doc_id"]] == source]
        assert mine[0]["target"] == pytest.approx(min(caps[source], weight * level), rel=0.01, abs=5)
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 2 * max(r["size"] for r in rows)


def test_similar_documents(docs, texts):
    def grams(text):
        w = WORD.findall(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in texts.items()}
    links, smallest = Counter(), {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0]
    for a, b in pairs * 3:
        smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    links.update(itertools.chain(*pairs))
    for block in (1024, 4):
        found = {r["doc_id"]: r[1:] for r in ngram_join.similar_documents(docs, block=block).collect()}
        assert found == {i: (smallest[i], links[i]) for i in sets}


def test_pieces_and_packing(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = best_fit_pack.tokenized_pieces(docs, TOKENIZER, piece_tokens=100)
    ids = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids[r["doc_id"]]) == 100 * r["piece"]
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    sequences = defaultdict(list)
    for r in best_fit_pack.pack(pieces.drop("ids"), 100, open_bins=8).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *itertools.accumulate(n for _, n in placed)][:-1]
        assert sum(n for _, n in placed) <= 100
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 100 + 8


def test_the_fullest_sequence_closes_first():
    bins = best_fit_pack.OpenSequences(capacity=10, limit=2)
    assert [bins.place(n) for n in (6, 7, 9, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_secrets(docs, texts):
    model = secret_crf.train(docs)
    rows = {r["doc_id"]: r for r in secret_crf.find_secrets(docs, model).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(r'token = "\w+', text)]
        spans += [f"hex:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9a-f]{32,}", text)]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (rows[i]["n_assign"], rows[i]["n_access"], rows[i]["n_hex"]) == (len(spans) // 2, 0, len(spans) // 2)


def test_the_field_finds_secrets_that_it_has_not_seen(spark):
    """All tokens and key names here are made up."""
    draw = random.Random(1)
    code = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    prose = lambda: " ".join(draw.choice(["we", "went", "home", "at", "noon", "again"]) for _ in range(25))
    rows = [(f'{prose()} token = "{code()}" {prose()}' if i % 3 else prose() + " " + prose(),) for i in range(300)]
    model = secret_crf.train(spark.createDataFrame(rows, "text string"))
    fresh = [f'{prose()} token = "{code()}" {prose()}'.encode(), prose().encode()]
    found, nothing = secret_crf.model_spans(model, fresh)
    assert nothing == [] and len(found) == 1 and re.fullmatch(rb'token = "[0-9a-f]{40}', fresh[0][slice(*found[0][:2])])


def test_the_field_finds_forms_that_no_pattern_knows(spark):
    """All secrets here are made up, as are the addresses and numbers that must not be taken for one."""
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choice(["we", "went", "home", "at", "noon", "again", "on", "2021-04-05", "www.site.org/a", "3.50"]) for _ in range(25))
    code = lambda k=32: "".join(draw.choices("ABCDEFGHijklmnopqrs0123456789", k=k))
    rows = [(f'{prose()} token = "{code()}" {prose()}' if i % 3 == 0 else prose() + " " + prose(),) for i in range(900)]
    model = secret_crf.train(spark.createDataFrame(rows, "text string"))
    forms = ["ghx_{}", "session {}", "x-signature:{}", "<{}>", "sig={}&", "{}"]
    hidden = [f"{prose()} {draw.choice(forms).format(code(draw.randrange(20, 40)))} {prose()}".encode() for _ in range(100)]
    assert not any(secret_crf.base_spans(t) for t in hidden)
    assert sum(map(bool, secret_crf.model_spans(model, hidden))) >= 80
    assert sum(map(bool, secret_crf.model_spans(model, [prose().encode() for _ in range(200)]))) <= 4


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, ngram_join.drop_near_copies])
def test_texts_that_share_an_id_all_stay(spark, drop):
    words = lambda seed: " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=60))
    rows = [(1, words(1)), (1, words(2)), (None, words(3)), (None, words(4)), (2, words(2)), (3, words(5)), (3, words(5)), (None, words(4))]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, rank string")
    kept = drop(table)
    assert kept.columns == table.columns and sorted(r["text"] for r in kept.collect()) == sorted(words(k) for k in range(1, 6))
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} >= {(1, words(1)), (2, words(2))}


def test_quality(docs, texts):
    for r in quality_rules.judge(docs).collect():
        text, words = texts[r["doc_id"]], WORD.findall(texts[r["doc_id"]])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert r[1:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_rules_run_in_any_order_keep_the_same(docs):
    rules = quality_rules.text_rules()
    assert set(quality_rules.cheapest_first(docs, rules)) == set(rules)
    kept = [docs.filter("text is not null").filter(quality_rules.cascade(rules, o)).count() for o in (list(rules), list(rules)[::-1])]
    assert kept[0] == kept[1]


def test_scores(docs, texts):
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t)] + [None]
    fold = lambda i: zlib.crc32(str(i).encode()) % 7
    seen = Counter(w for i, t in texts.items() if fold(i) != 2 for w in tokens(t))
    total = seen.total()
    rows = maxent_lm.score_texts(docs, frequent=5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert r[1:5] == (fold(r["doc_id"]) == 2, len(own), sum(w in seen for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_the_language_model_grows_with_its_words():
    sizes = [maxent_lm.bucket_count(10**n) for n in range(10)]
    assert sizes[0] == 4096 and sizes == sorted(sizes) and sizes[5] < sizes[6] < sizes[7]
    row = 4 * maxent_lm.KINDS * maxent_lm.CLASSES
    assert all(maxent_lm.bucket_count(10**9, size) * row <= size for size in (1 << 20, 100 << 20))


def test_languages(spark):
    """Invented words from two sets of syllables stand for two languages."""
    draw = random.Random(2)
    parts = {"p": ["ka", "lo", "mi", "ta"], "q": ["sch", "ung", "ter", "ein"]}
    word = lambda lang: "".join(draw.choice(parts[lang]) for _ in range(draw.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(1 + i % 40)), lang) for i in range(400) for lang in ["pq"[i % 2]]]
    rows += [(400, "12 34 !", "p"), (401, None, "q"), (402, "karlo", None), (403, "xyzzy wvvw " * 40, "p")]
    # Made-up junk that no model learned from: one without a label, one with a label but held out.
    rows += [(404, "qvxj fjwq " * 40, None), (409, "bdfg pwqv " * 40, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.held_out_languages(docs).collect()}
    right = [found[i]["lang_pred"] == lang for i, _, lang in rows[:400] if found[i]["held_out"]]
    assert len(found) == 406 and len(right) > 40 and np.mean(right) > 0.97
    assert [found[i]["lang_pred"] for i in (400, 401)] == ["und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    dropped = {r["doc_id"] for r in docs.join(language_id.drop_unidentified(docs), "doc_id", "left_anti").collect()}
    assert dropped == {i for i, r in found.items() if r["lang_rejected"]}
    assert {400, 401, 404, 409} <= dropped and not dropped & set(range(400))
    models = language_id.train(docs.filter(language_id.fold(F.col("doc_id"), 5) != 0))
    assert np.isfinite(models.allowed).all() and (models.usual > 0).all()


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_copies,
        source_mix.mix_sources,
        ngram_join.similar_documents,
        lambda docs: best_fit_pack.packed_documents(docs, TOKENIZER),
        lambda docs: secret_crf.find_secrets(docs, secret_crf.train(docs)),
        quality_rules.judge,
        maxent_lm.score_texts,
        language_id.held_out_languages,
    ],
)
def test_odd_tables(operator, odd_tables):
    empty, mixed, nulls = (operator(t).count() for t in odd_tables)
    assert empty == 0 and mixed >= 80 and nulls in (0, 1, 2)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_tables(spark, stage, odd_tables, docs):
    for table in odd_tables:
        result = stage(spark, table, "")
        if stage is not corpus_pipeline.pack:
            assert result.columns == docs.columns
        assert result.count() <= 3 * table.count() + 10


def test_length_buckets(docs, texts, odd_tables):
    """Pieces put together again give each text's tokens, and none is longer or padded."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    folder = new_work_dir(docs.sparkSession, "buckets")
    length_buckets.write_buckets(length_buckets.binary_sequences(docs, TOKENIZER, longest=64), folder)
    rows = length_buckets.read_buckets(docs.sparkSession, folder).orderBy("doc_id", "start").collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    found = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert r["start"] == len(found[r["doc_id"]]) and r["length"] == len(ids) <= 64 and len(ids).bit_count() == 1
        found[r["doc_id"]] += ids
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert {r["doc_tokens"] == len(found[r["doc_id"]]) for r in rows} == {True}
    short = length_buckets.read_buckets(docs.sparkSession, folder, [1, 2])
    assert short.count() == sum(r["length"] <= 2 for r in rows)
    counts = [length_buckets.binary_sequences(t, TOKENIZER).where("doc_id is null").count() for t in odd_tables]
    assert counts == [0, 2, 2]
    with pytest.raises(ValueError):
        length_buckets.binary_sequences(docs, TOKENIZER, longest=100)
