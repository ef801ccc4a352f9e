"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tally.llm import byte_bpe, decontamination, language, ngram_join, personal_data
from tally.llm import repeated_passages, token_counts, toxicity, vector_search
from tally.llm.column_maps import append_columns
from tally.llm.components import connected_components
from tally.llm.signature_tree import similar_groups
from tally.llm.word_hashes import hash_line_words, hash_words

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("", "ba", "den", "fil", "gor", "hut", "jam")]


def prose(rng, n):
    return " ".join(rng.choice(VOCABULARY) + str(rng.randint(0, 40)) for _ in range(n))


def changed(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 99))
    return " ".join(words)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    texts = [None, "", "  \n ", "one", "one", "One two", "a" * 40_000]
    base = [prose(rng, rng.choice([5, 30, 80, 200])) for _ in range(25)]
    texts += base + [changed(rng, t, rng.randint(0, 4)) for t in base for _ in range(2)]
    texts += ["\n".join([prose(rng, 12), changed(rng, base[0], 1), "shared line of several words", prose(rng, 20)]) for _ in range(8)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(40, texts[40], "x"), (41, "same id, other text", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, KEYS string").repartition(5)


def words_of(text):
    return (text or "").encode().lower().split()


def test_word_hashes_do_not_depend_on_blocks():
    texts = ["Ab cd", None, "x" * 100_000 + " ab", "", "cd " * 30_000]
    hashes, offsets = hash_words(texts)
    assert np.diff(offsets).tolist() == [2, 0, 2, 0, 30_000]
    assert hashes[0] == hashes[3] and len(set(hashes[4:].tolist())) == 1 and hashes[4] == hashes[1]


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_linked_documents_match_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    got = sorted(map(tuple, ngram_join.link_documents(documents, 4, 85).collect()))
    rows = [(r.doc_id, words_of(r.text)) for r in documents.collect()]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    assert got == sorted((rows[i][0], len(s), first[group[i]]) for i, s in enumerate(sets))


def test_parts_of_similar_sets_agree():
    rng = np.random.default_rng(3)
    low = (1 << ngram_join.CLASS_BITS) - 1
    for _ in range(600):
        n = int(rng.integers(1, 400))
        one = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        cut = one[: max(1, int(np.ceil(len(one) * 0.9)))]
        extra = rng.integers(0, 1 << 63, int(len(one) * 0.05), dtype=np.uint64)
        other = np.unique(np.concatenate([cut, extra]))
        overlap = len(np.intersect1d(one, other))
        if 100 * overlap >= 80 * (len(one) + len(other) - overlap):
            (keys, need), (other_keys, other_need) = ngram_join.part_keys(one, 80), ngram_join.part_keys(other, 80)
            size_class = int(np.searchsorted(ngram_join.CLASSES, max(len(one), len(other))))
            shared = np.intersect1d(keys, other_keys)
            least = [int(n[n & low == size_class][0]) >> ngram_join.CLASS_BITS for n in (need, other_need)]
            assert (shared & low == size_class).sum() >= max(least) > 0


def test_signature_trees_join_two_sides():
    sets = [np.arange(i, i + 50) for i in range(0, 400, 2)]
    assert len(set(similar_groups(sets, np.zeros(200, int), 90).tolist())) == 1
    apart = similar_groups([sets[0], sets[1], sets[100]], np.array([0, 1, 1]), 90)
    assert apart[0] == apart[1] != apart[2]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    labels = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert len({labels[i] for i in range(61)}) == 1 == len({labels[i] for i in range(100, 140)})
    assert labels[0] != labels[100] and len(labels) == 101
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def removed_lines(rows):
    """What ``repeated_lines`` must remove of ``(doc_id, text)`` rows, by comparing every line with all kept ones."""
    kept, expected, known = [], set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for i, line in enumerate((text or "").split("\n")):
            own = frozenset(words_of(line))
            if own:
                gone = known.get(own, any(100 * len(own & k) >= 80 * len(own | k) for k in kept))
                known[own] = True
                expected |= {(doc_id, i)} if gone else set()
                kept += [] if gone else [own]
    return expected


def test_words_of_lines_have_equal_hashes_exactly_if_they_are_equal():
    rng = random.Random(8)
    texts = ["".join(rng.choice("aBbA\n\t  é\x00\x0b😀zzzz") for _ in range(60)) for _ in range(500)]
    texts += [None, "", "x" * 5_000 + " " + "X" * 5_000 + "\n" + "y" * 4_096 + " " + "y" * 4_097]
    old, lines = hash_words([line for t in texts for line in (t or "").split("\n")])
    new, offsets = hash_line_words(texts)
    assert offsets.tolist() == lines.tolist()
    assert len({*zip(old.tolist(), new.tolist())}) == len({*old.tolist()}) == len({*new.tolist()})


def test_repeated_passages_cover_shared_text(spark):
    rng = random.Random(5)
    shared = prose(rng, 70)
    texts = [f"{prose(rng, 90)} {shared} {prose(rng, 33)}", f"{shared} {prose(rng, 60)}", prose(rng, 300), shared[:100], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.start_word, r.end_word, r.other_doc_id) for r in repeated_passages.repeated_passages(docs).collect()}
    assert found == {0: (90, 160, 1), 1: (0, 70, 0)}


def repeated_stretches(texts, least):
    """Stretches of words in runs of ``least`` words that occur more than once, by looking up every run."""
    places = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for a in range(len(words) - least + 1):
            places.setdefault(tuple(words[a : a + least]), []).append((i, a))
    found = set()
    for i, a in sorted(p for own in places.values() if len(own) > 1 for p in own):
        last = max((s for s in found if s[0] == i), default=(i, -1, -1))
        if a <= last[2]:
            found.remove(last)
            found.add((i, last[1], a + least))
        else:
            found.add((i, a, a + least))
    return found


@pytest.mark.parametrize("group_rows, slice_rows", [(0, 2_000), (4, 3), (20_000, 2_000)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group_rows, slice_rows):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(repeated_passages, "SLICE_ROWS", slice_rows)
    rng = random.Random(17)
    texts = [None, "", "same " * 120, prose(rng, 49)]
    for length in (50, 51, 60, 80):
        for _ in range(4):
            passage = prose(rng, length)
            tail = passage.split(" ")[-35:]
            # Two whole copies, and many documents that only share the end or the start of the passage.
            texts += [f"{prose(rng, rng.randint(0, 40))} {passage} {prose(rng, 20)}" for _ in range(2)]
            texts += [f"{prose(rng, 30)} {' '.join(tail)} {prose(rng, 30)}" for _ in range(12)]
            texts += [f"{prose(rng, 9)} {' '.join(passage.split(' ')[:40])} {prose(rng, 30)}" for _ in range(5)]
    texts += [texts[5], texts[5], changed(rng, texts[5], 1), f"{texts[6]} {texts[6]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in got} == repeated_stretches(texts, 50)
    held = {r.doc_id for r in got}
    assert len(got) > 30 and all(r.other_doc_id in held for r in got)


def test_benchmark_overlaps_allow_replaced_words(spark):
    rng = random.Random(6)
    items = [prose(rng, 30), prose(rng, 60), "too short", None]
    texts = [f"{prose(rng, 50)} {items[0]} {prose(rng, 9)}", changed(rng, items[1], 4), prose(rng, 200), None, "", items[0].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in got} == {(0, 0, 50), (1, 1, 0), (5, 0, 0)}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_overlaps_split_each_compared_text_once(spark):
    docs = spark.createDataFrame([(0, prose(random.Random(8), 90))], "doc_id bigint, text string")
    found = decontamination.benchmark_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id"))
    # Once for the document and twice for the benchmark, not once for each word.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 3


def test_short_benchmark_items_match_brute_force(spark):
    rng = random.Random(21)
    items = [" ".join(f"q{rng.randint(0, 999)}" for _ in range(n)) for n in range(1, 15)]
    texts = [None, "", " \n"]
    for item in items:
        for replaced in range(4):
            words = item.split()
            for place in rng.sample(range(len(words)), min(replaced, len(words))):
                words[place] = "other"
            texts.append(" ".join([prose(rng, rng.randint(0, 4)), *words, prose(rng, rng.randint(0, 4))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id bigint, text string")
    expected = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        for j, item in enumerate(items):
            own = item.split()
            laid = (sum(a == b for a, b in zip(own, words[at:])) for at in range(len(words)))
            if max(laid, default=0) * 10 >= 8 * len(own):
                expected.add((i, j))
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == expected


def test_documents_without_id_lose_benchmark_passages(spark, scratch):
    rng = random.Random(7)
    item = prose(rng, 30)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{prose(rng, 20)} {item}"), (None, "clean"), (None, None), (1, item), (2, prose(rng, 40))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_documents(spark, docs, scratch)
    assert left.columns == docs.columns and set(map(tuple, left.collect())) == {rows[1], rows[2], rows[4]}


def test_pattern_spans_match_python(spark):
    # Made-up fragments that touch, overlap and almost match.
    parts = ["a@b.co", "%x@y.com", "@", ".", "1.2.3.4", "300.1.1.1", "5", "+1 (234) 555-6789", "4111 1111 1111 1111", " ", "é", "😀", "+", "-"]
    rng = random.Random(8)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    ours = {"email": personal_data.EMAIL, "ip": personal_data.IP, "card": personal_data.CARD, "phone": personal_data.PHONE}
    found = docs.select("text", *[personal_data.spans(docs.text, p, k).alias(k) for k, p in ours.items()]).collect()
    for row in found:
        for kind, pattern in patterns.items():
            assert [(s.start, s.end) for s in row[kind]] == [m.span() for m in re.finditer(pattern, row.text)]


def test_secrets_are_found_from_votes(spark):
    rng = random.Random(9)
    # Made-up passwords and order numbers.
    secret = lambda: "password=" + "".join(rng.choice("0123456789abcdef") for _ in range(18))
    texts = [f"{prose(rng, 6)} {secret()} end" if i % 3 else f"order 2024-{rng.randint(10**9, 10**10)}" for i in range(90)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: len(r.secrets or ()) for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: int(bool(t) and "password" in t) for i, t in enumerate(texts)}


TRICKY = ["a", "the", "'s", "'", " ", "  ", "\n\n", " \t", "23", "é", "中文", "。", "...", "<|endoftext|>", "<|endo", "x" * 40, " "]


def test_chunked_encodings_equal_whole_ones():
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        counter = token_counts.load_encoding(file.read())
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rng = random.Random(3)
    for _ in range(600):
        text = "".join(rng.choice(TRICKY) for _ in range(rng.randint(0, 120)))
        chunk, overlap = rng.choice([5, 20, 40]), rng.choice([3, 8, 20])
        pieces = byte_bpe.stretches(text, chunk=chunk, overlap=overlap)
        assert [i for p in pieces for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)
        assert token_counts.count_tokens(counter, text, chunk, overlap) == len(library.encode(text, add_special_tokens=False))


def test_encoding_round_trip(spark, documents):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents, ranks), ranks).collect()
    assert len(rows) == documents.count() and all(bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-3, 4, (230, 5))
    values[100:200] = values[100]  # many ties
    ids = np.arange(230)
    ids[7] = 0  # a repeated id with another vector
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, values)], "vec_id bigint, vector array<bigint>").repartition(4)
    got = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).collect()
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        score = values @ values[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:10]
        expected += [(int(ids[q]), n + 1, int(ids[i]), int(score[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_network_tells_languages_apart():
    rng = random.Random(4)
    texts = [(" ".join(rng.choice(w) for _ in range(40)), n) for n, w in (("aa", ["ola", "casa", "pero"]), ("bb", ["und", "nicht", "haus"])) for _ in range(60)]
    network = language.train(texts[::2])
    names, score = network.classify([t for t, _ in texts[1::2]] + [None, "", "12 !?", "½ ² ①"])
    assert names == [n for _, n in texts[1::2]] + ["und"] * 4
    assert ((score >= 0) & (score <= 1)).all()


def test_toxicity_learns_from_positives_and_unlabelled_texts():
    rng = random.Random(4)
    toxic = lambda: f"{prose(rng, 30)} nastyword {prose(rng, 20)}"  # a made-up insult
    positive, unlabelled = [toxic() for _ in range(80)], [toxic() if i % 8 == 0 else prose(rng, 50) for i in range(640)]
    model = toxicity.train(positive, unlabelled, 0.125)
    assert (model.score([toxic() for _ in range(40)]) >= 0.5).mean() > 0.95
    assert (model.score([prose(rng, 50) for _ in range(40)] + [None, ""]) < 0.5).all()


@pytest.mark.parametrize("toxic", [[], [1], [1, 1, 1, 0]])
def test_texts_without_evidence_are_not_toxic(spark, toxic):
    texts = ["one plain text", "another text", None, "", "the last of them"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels, F.lit(True))
    assert toxicity.score_toxicity(docs, model).where("predicted = 1").isEmpty()


def test_whole_pipeline_keeps_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(31)
    clean = [prose(rng, 60) for _ in range(12)]
    item = prose(rng, 30)
    texts = [*clean, clean[0], changed(rng, clean[1], 1), f"{prose(rng, 20)} {item}", "½ ²", None, ""]
    rows = [(i, t, "xx", "here", 0.9, 1, "own") for i, t in enumerate(texts)]
    tables = {
        "documents": (rows, "doc_id bigint, text string, lang string, source string, score double, predicted int, text_key string"),
        "labels": ([], "doc_id bigint, toxic int"),
        "benchmark": ([(1, item)], "item_id bigint, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns and left.where("score <> 0.9 or text_key <> 'own'").isEmpty()
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in encoded.collect()} == {*range(12), 15, 16, 17}


def test_pipeline_sends_each_text_to_one_python_process_once(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(1, "plain words", "xx", "here")], "doc_id bigint, text string, lang string, source string")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    sent, score = [], toxicity.score_toxicity
    monkeypatch.setattr(toxicity, "score_toxicity", lambda rows, model: sent.append(rows) or score(rows, model))
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).collect() == docs.collect()
    assert sent[0].select(F.to_json(F.struct("*"))).first()[0].count("plain words") == 1
    encoded = corpus_pipeline.encode(spark, docs, scratch)
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert encoded.first().n_bytes == len("plain words")


def test_new_columns_replace_clashing_ones(spark, documents):
    out = append_columns(documents, "text", "keys int", lambda texts: [pa.array([1] * len(texts), pa.int32())])
    assert out.columns == ["doc_id", "text", "keys"] and out.count() == documents.count()
