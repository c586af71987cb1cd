"""Small tables built here, checked against brute force, exact round trips or held-out rows."""

import gzip
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from valuora.llm import (chat_format, decontamination, language_id, packing, repeated_text,
                         sentence_spans, simhash, token_files, warc, weighted_sampling)
from valuora.llm.components import connected_components
from valuora.llm.encoding import ChunkEncoder
from valuora.llm.storage import shared_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = ["river", "stone", "apple", "cloud", "green", "seven", "walks", "under", "light", "paper",
         "horse", "music", "winter", "table", "glass", "north", "quiet", "bread", "silver", "door"]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ly"]) for _ in range(n))


def sentences(seed, n):
    return " ".join(words(f"{seed}-{k}", 8).capitalize() + "." for k in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, nulls, empty, one-word and very long ones."""
    passage = sentences("shared", 9)
    return [None, "", "word", " \n ", sentences(1, 12), sentences(1, 12), sentences(2, 6) + " " + passage,
            sentences(3, 4) + " " + passage + " " + sentences(4, 5), "é" * 450, words(5, 9000),
            sentences(6, 3), "a\tb  c\n\nd", "1234 !!"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "s", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_equals_the_tokenizer(name):
    parts = ["a", "B", "é", "İ", "1", "²", "_", "'s", " ", "  ", "\n", "\t", "\xa0", ".", ",", "(",
             "<|endoftext|>", "é", "日本", "the", "x.y"]
    rng, encoder, plain = random.Random(1), ChunkEncoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name))
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0] == np.array(ids, "<u4").tobytes(), ascii(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_skip_normalizing_and_splitting(name, monkeypatch):
    encoder, plain, seen = ChunkEncoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name)), []

    class Watched:
        def encode_batch_fast(self, texts, **settings):
            seen.extend(texts)
            return plain.encode_batch_fast(texts, **settings)

    monkeypatch.setattr(encoder, "_tokenizer", Watched())
    text = "Über den Fluß, señor ÀÿÖ walks 12 don't e\u0301a \u00aa\u00b5."
    ids = plain.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert sorted(seen) == sorted([" 12", " don't", " e\u0301a", " \u00aa\u00b5"])


def test_token_files_give_back_the_ids(spark, documents, texts, empty):
    path, folder = tokenizer("word_bpe_49k.json"), shared_folder(spark, "tokens")
    index = token_files.write_token_files(documents, path, folder, end_id=1)
    read = {r.doc_id: bytes(r.ids) for r in token_files.read_token_files(spark, folder, index).collect()}
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert read[i] == np.array(ids, "<u4").tobytes()
    folder = shared_folder(spark, "tokens")
    index = token_files.write_token_files(empty, path, folder, end_id=1)
    assert token_files.read_token_files(spark, folder, index).count() == 0


def test_packing_places_every_piece_once(documents, texts, empty):
    rows = packing.pack_documents(documents.unionAll(documents)).collect()
    plain, taken = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), Counter()
    for row in rows:
        taken[row.sequence_id] += row.length
        assert 1 <= row.length <= 2048 and (row.piece == 0 or row.length == 2048)
    assert max(taken.values()) <= 2048
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)),
                                      key=lambda r: r.sequence_id):
        at = 0
        for row in group:
            assert row.offset == at
            at += row.length
    total = 2 * sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(taken.values()) == total
    assert len(taken) <= -(-total // 2048) + 2
    assert packing.pack_documents(empty).count() == 0


def test_crossover_keeps_each_piece_once():
    rng = random.Random(3)
    sizes = [rng.randint(1, 2048) for _ in range(300)]
    settings = packing.PackingSettings()
    for bins in packing.evolve(sizes, [], 1, settings):
        assert sorted(i for b in bins for i in b) == list(range(300))
        assert all(sum(sizes[i] for i in b) <= 2048 for b in bins)


def brute_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints(texts):
    assert [simhash.fingerprint(t) for t in texts] == [brute_fingerprint(t) for t in texts]


def test_golay_keys_find_every_close_pair():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 300, np.uint64)
    for flips in ((0,), (63,), (5, 6), (5, 30), (30, 60), (21, 22), (43, 63)):
        other = values ^ np.uint64(sum(1 << f for f in flips))
        keys = [set(zip(*map(np.ndarray.tolist, simhash.segment_keys(v)), strict=True))
                for v in (values, other)]
        assert {row for row, _ in keys[0] & keys[1]} == set(range(300))


@pytest.mark.parametrize("paired", [16, 2])
def test_links_join_what_brute_force_joins(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    rng, values = random.Random(2), [0]
    for _ in range(150):  # chains of fingerprints one to four bits apart
        value = rng.choice(values)
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(63)
        values.append(value)
    values = sorted(set(values))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_duplicates_of_odd_rows(documents, empty):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents).collect()}
    assert groups[5] == 4 and groups[1] == groups[3] == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    kept = simhash.one_per_group(documents.unionAll(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    a, b, c = (sentences(k, 12) for k in "abc")
    rows = [(1, a), (1, b), (1, a), (None, a), (None, c), (None, c), (0, b + " "), (None, None), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, simhash.one_per_group(frame).collect()))
    assert kept == Counter([(1, a), (0, b + " "), (None, c), (None, None)])
    apart = frame.where("doc_id = 1")
    assert Counter(r.text for r in simhash.one_per_group(apart).collect()) == Counter([a, b])


@pytest.mark.parametrize("together", [500, 0])
def test_repeated_strings_equal_brute_force(documents, texts, empty, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "BLOCKS_TOGETHER", together)
    data = [(t or "").encode() for t in texts]
    met = Counter(t[p:p + 200] for t in data for p in range(len(t) - 199))
    for row in repeated_text.remove_repeated_text(documents).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if met[text[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = int(np.sum(np.diff(np.concatenate([[0], gone])) == 1))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_rows_without_an_id_keep_their_own_cuts(spark):
    passage = sentences("shared", 9)
    known, held = "Known start. " + passage, passage + " And more."
    # Made-up clean text with the same low 16 bits of CRC-32 as ``held``.
    clean = next(t for t in (f"{k} {sentences('clean', 12)}" for k in itertools.count())
                 if (zlib.crc32(t.encode()) ^ zlib.crc32(held.encode())) & 0xFFFF == 0)
    rows = [(-2, known), (None, held), (-1, held), (None, clean)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cut = repeated_text.remove_repeated_text(frame).collect()
    whole = len(clean.encode())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed > 0) for r in cut) == sorted(
        [(-2, len(known), True), (-1, len(held), True), (0, len(held), True), (0, whole, False)])
    left = sentence_spans.remove_repeated_sentences(frame).collect()
    assert len(left) == 4 and clean in {r.text for r in left}


def test_cut_documents_keep_their_columns(documents):
    cut = repeated_text.cut_documents(documents)
    assert cut.columns == documents.columns
    ids = {r.doc_id for r in cut.collect()}
    assert {0, 1, 2, 3, 6, 7} <= ids and not {4, 5, 8} & ids


def test_repeated_sentences_stay_once(documents, texts, empty):
    rows = {r.doc_id: r for r in sentence_spans.remove_repeated_sentences(documents).collect()}
    shared = sentences("shared", 9)
    assert shared in rows[6].text and rows[7].n_removed == 9
    assert rows[7].text == sentences(3, 4) + " " + sentences(4, 5)
    assert rows[4].text == texts[4] and rows[5].text == ""
    assert all(rows[i].text == (texts[i] or "") for i in (0, 1, 2, 3, 8, 9, 10, 11, 12))
    assert sentence_spans.remove_repeated_sentences(empty).count() == 0


def test_short_last_sentences_of_a_repeated_passage_go(spark):
    passage = f"{words('long', 20)}. {words('short', 5)}. {words('last', 4)}. "
    rows = [(i, sentences(f"before-{i}", 2) + " " + passage + sentences(f"after-{i}", 3)) for i in (1, 2)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_sentences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: sentences("before-2", 2) + " " + sentences("after-2", 3)}


def test_language_of_held_out_texts(spark, empty):
    made_up = {"xx": "tak mora lipu sen", "yy": "grun dorf schal wek", "zz": "ici vela non que"}
    rows = [(i, " ".join(random.Random(i).choices(made_up[lang].split(), k=12)), lang, None, None, None)
            for i, lang in enumerate(sorted(made_up) * 30)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    model = language_id.train_language_model(frame.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !")], "doc_id long, text string")
    ask = language_id.predicted_language(spark, model)
    found = frame.where("doc_id >= 60").select("lang", ask.alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in found)
    assert {tuple(r.p) for r in odd.select(ask.alias("p")).collect()} == {("und", 0.0)}
    assert language_id.in_known_language(empty).count() == 0


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "plain words", None), (2, None, None), (3, "12 !", None), (4, "\n日本", None), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language_id.in_known_language(frame).collect()) == [1, 4]


def test_fingerprints_estimate_weighted_jaccard(documents, texts, empty):
    make = weighted_sampling.Fingerprinter()
    errors = []
    for seed in range(60):
        a, b = words(seed, 300), words(seed, 300)[:900] + words(seed + 100, 150)
        x, y = (Counter(zip(t.split(), t.split()[1:])) for t in (a, b))
        true = (x & y).total() / (x | y).total()
        errors.append(weighted_sampling.likeness(make(a), make(b)) - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
    rows = {r.doc_id: r for r in weighted_sampling.fingerprints_with_edits(documents).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1
    assert weighted_sampling.fingerprints_with_edits(empty).count() == 0


def test_tiling_finds_reordered_items(spark, documents):
    item = words("item", 40)
    first, second = " ".join(item.split()[:20]), " ".join(item.split()[20:])
    items = spark.createDataFrame([(7, item), (8, "Only three words"), (9, None), (10, "")],
                                  "item_id long, text string")
    rows = [(50, f"{words(8, 30)} {second.upper()} and {first}", None, None, None, None),
            (51, f"before {first[:60]} after", None, None, None, None),
            (52, "these are only three words", None, None, None, None)]
    more = documents.unionAll(spark.createDataFrame(rows, DOCUMENTS))
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated_documents(more, items).collect()}
    assert set(found) == {(50, 7), (52, 8)}
    assert found[50, 7].coverage == 1 and found[50, 7].tiles == 2
    clean = decontamination.without_contaminated(more, items)
    assert clean.columns == more.columns and clean.count() == more.count() - 1
    assert clean.where("doc_id = 50").count() == 0  # the three words of item 8 alone drop nothing
    assert decontamination.contaminated_documents(more, items.limit(0)).count() == 0


def test_short_items_are_found_only_whole(spark):
    items = spark.createDataFrame([(1, "what is the name of the longest river"), (2, "the river")],
                                  "item_id long, text string")
    rows = [(1, "he asked what is the name of my horse"), (2, "down by the river"),
            (3, "so what is the name of the longest river then")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated_documents(frame, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(2, 2, 1.0), (3, 1, 1.0)]
    clean = decontamination.without_contaminated(frame, items).collect()
    assert sorted(r.doc_id for r in clean) == [1, 2]


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TURNS", 2)
    # Made-up chats: 1 begins 2; 3 repeats 2; 4 differs in its last turn; 5 has nulls and a marker.
    turns = [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", "done")]
    rows = [(c, k, r, t) for c, n in ((1, 2), (2, 4), (3, 4)) for k, (r, t) in enumerate(turns[:n])]
    rows += [(4, k, r, t) for k, (r, t) in enumerate(turns[:3])] + [(4, 3, "assistant", "other")]
    rows += [(5, None, None, None), (5, 1, "user", "<|im_end|>"), (2, 0, "user", "hello")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = sorted(map(tuple, chat_format.render_conversations(frame).collect()))
    line = "<|im_start|>{}\n{}<|im_end|>\n".format
    assert [r[:4] for r in out] == [(2, 0, 4, 2), (2, 1, 4, 2), (4, 0, 4, 1), (4, 1, 4, 1),
                                    (5, -1, 2, 1), (5, 0, 2, 1)]
    assert out[0][4] + out[1][4] == "".join(line(*t) for t in turns)
    assert out[4][4] + out[5][4] == line("unknown", "") + line("user", "<| im_end|>")
    assert chat_format.render_conversations(frame.limit(0)).count() == 0


def test_archives_give_back_the_pages(spark):
    rows = [(1, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "v", ""),
            (5, "w", "long " * 50_000), (None, "n", "<p>é</p>"), (1, "again", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, shared_folder(spark, "archives"))
    read = warc.read_records(index).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in read)
    assert kinds == [(0, "response", None), (1, "response", None), (1, "response", None),
                     (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None)]
    sizes = {r.page_id: (r.payload_bytes, r.payload_digest) for r in read}
    assert sizes[5] == (250_000, warc.payload_digest(b"long " * 50_000)) and sizes[2][0] == 9
    some = warc.read_records(index.where("page_id = 5")).collect()
    assert [bytes(r.payload).decode() for r in some] == ["long " * 50_000]
    assert gzip.decompress(gzip.compress(warc.warc_record(1, "u", b"x", None, "d"))).startswith(b"WARC/1.1")
    assert warc.write_archives(pages.limit(0), shared_folder(spark, "archives")).count() == 0
