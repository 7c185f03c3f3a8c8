"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import near_duplicates
from cumulus.llm.chat import ChatTemplate, format_conversations
from cumulus.llm.components import Forest, components
from cumulus.llm.contamination import find_benchmark_items
from cumulus.llm.fingerprints import add_fingerprints, fingerprint, likeness, phrase_ends
from cumulus.llm.lines import repeated_lines, without_repeated_lines
from cumulus.llm.near_duplicates import near_duplicate_groups
from cumulus.llm.packing import OpenSequences, WordTokens, pack, token_pieces
from cumulus.llm.secret_scan import candidates, learn_secrets, scan_for_secrets
from cumulus.llm.substrings import remove_earlier_passages, remove_repeated_bytes
from cumulus.llm.toxicity import learn_toxicity, score_toxicity, training_documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int, str | None]]:
    """Made-up documents: shared passages, copies, edits, repeats inside one text, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]

    def some(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, base = some(70), some(120)
    edited = base.split()
    edited[60] = "changed"
    rows = [some(90) + " " + passage + " " + some(30), some(10) + "\n" + passage + "\t" + some(80), base, base,
            " ".join(edited), (some(45) + " ") * 3, "ab" * 400, some(4000), "", None, "   \n ", "one", "One", "x y",
            passage, base.upper()]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names clash with what operators use inside.
    frame = spark.createDataFrame(_texts(), "doc_id long, text string")
    return frame.withColumns({"start": F.lit(None).cast("string"), "key": F.lit(1), "root": F.lit("r")}).repartition(3)


def _covered(size: int, length: int, again) -> bytearray:
    marks = bytearray(size)
    for p in range(size - length + 1):
        if again(p):
            marks[p:p + length] = b"\1" * length
    return marks


def test_repeated_bytes(docs):
    texts = {i: (t or "").encode() for i, t in _texts()}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for p in range(len(t) - 199):
            seen[t[p:p + 200]] = seen.get(t[p:p + 200], 0) + 1
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        marks = _covered(len(t), 200, lambda p, t=t: seen[t[p:p + 200]] > 1)
        assert bytes(rows[i].kept) == bytes(b for b, gone in zip(t, marks, strict=True) if not gone)
        assert len(rows[i].removed) == len(re.findall(b"\1+", bytes(marks)))


def test_earlier_passages(docs):
    texts = {i: WORD.findall((t or "").encode()) for i, t in _texts()}
    first: dict[tuple, int] = {}
    for i, w in texts.items():
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p:p + 50]), i)
    rows = {r.doc_id: r for r in remove_earlier_passages(docs).collect()}
    for i, w in texts.items():
        marks = _covered(len(w), 50, lambda p, w=w, i=i: first[tuple(w[p:p + 50])] < i)
        assert rows[i].length == len(w)
        assert bytes(rows[i].kept) == b" ".join(x for x, gone in zip(w, marks, strict=True) if not gone)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.n_shingles > 0, r.component_id) for r in near_duplicate_groups(docs, 2).collect()}
    ids = [i for i, _ in _texts()]
    group = {ids[2], ids[3], ids[4]}
    assert {found[i][1] for i in group} == {ids[2]}
    assert found[ids[12]][1] == ids[11] and found[ids[13]][1] == ids[13]  # "One" is "one"
    assert all(found[i] == (False, i) for i in ids[8:11])


def _groups_by_brute_force(texts, size: int, percent: int) -> dict[int, int]:
    """Smallest id that links lead to, by comparing all pairs that share a shingle."""
    sets = {}
    for i, text in texts:
        words = [w.lower() for w in WORD.findall((text or "").encode())]
        sets[i] = {tuple(words[p:p + size]) for p in range(max(len(words) - size + 1, bool(words)))}
    holders: dict[tuple, list[int]] = {}
    forest = Forest()
    for i, own in sorted(sets.items()):
        shared: dict[int, int] = {}
        for shingle in own:
            for j in holders.setdefault(shingle, []):
                shared[j] = shared.get(j, 0) + 1
            holders[shingle].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                forest.join(i, j)
    return {i: forest.root(i) for i in sets}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicates_of_whole_tables(spark, data_root, monkeypatch, tables, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    folder = os.path.join(data_root, tables)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = near_duplicates.near_duplicates_report(spark, folder).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups_by_brute_force(texts, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_are_linked_through_all_members(spark, monkeypatch):
    """Chains of edits, in which far ends are not alike, in parts of three documents."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "LEADS", 1)
    rng = random.Random(6)
    words, texts = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(90)], []
    for i in range(60):
        words[rng.randrange(90)] = f"edit{i}"
        texts.append((i * 5, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 2, 93).collect()}
    assert found == _groups_by_brute_force(texts, 2, 93)


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(70, 60), (5, 5)], "a long, b long")
    roots = {r.member: r.root for r in components(links).collect()}
    assert roots == {**{i: 1 for i in range(2, 41)}, 70: 60}


def test_repeated_lines(spark):
    line = "a line that is long enough to be looked at, with some words in it, "
    line += "and with more of them behind, so that one changed letter matters little"
    near = line.replace("some", "same")
    rows = [(1, f"head\n{line}\n\nshort"), (2, f"{near}\nown words stand here, and nobody else has written them so"),
            (3, None), (4, ""), (5, line), (6, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.line): (r.first_doc_id, r.first_line, r.kept) for r in repeated_lines(docs).collect()}
    assert found == {(1, 1): (1, 1, True), (2, 0): (1, 1, False), (5, 0): (1, 1, False),
                     (1, 2): (1, 2, True), (6, 0): (1, 2, False)}
    left = dict(without_repeated_lines(docs).collect())
    assert left == dict(rows) | {2: rows[1][1].split("\n")[1], 5: "", 6: ""}


def test_empty_lines_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "again and again\n"), (2, "first paragraph\n\nagain and again\n\nsecond paragraph\n"), (3, None)],
                                 "doc_id long, text string")
    extra = docs.withColumns({"dropped": F.lit("d"), "row": F.lit(1), "of_doc": F.lit(2), "n_chars": F.length("text")})
    found = without_repeated_lines(extra)
    assert found.schema == extra.schema
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "again and again\n", "d", 1, 2, 16), (2, "first paragraph\n\n\nsecond paragraph\n", "d", 1, 2, 35), (3, None, "d", 1, 2, None)]


def test_repeated_short_lines(spark):
    texts = ["All rights reserved.\n}\nown", "}\nALL RIGHTS RESERVED.\nx", None, "all rights reserved!\n12345678\n1234567",
             "----------\n1234567\n12345678", "------------"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {
        0: texts[0], 1: "x", 2: None, 3: "12345678\n1234567", 4: "----------", 5: ""}


def test_benchmark_items(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank today"
    text = "words before. " * 50 + item.upper().replace(" LAZY", ", LAZY") + " and after" * 50
    docs = spark.createDataFrame([(1, text), (2, "the quick brown fox"), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "the"), (9, None), (10, "fox brown"), (11, "..."), (12, "Quick, brown fox")],
                                  "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.shared) for r in find_benchmark_items(docs, items).collect()) == [
        (1, 7, 11), (1, 8, 1), (1, 12, 1), (2, 8, 1), (2, 12, 1)]
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_fingerprints(spark, docs):
    assert phrase_ends("aabab") == [1, 3, 5] and phrase_ends("") == []
    frame = add_fingerprints(docs.select("doc_id", "text"), {"text": "print"})
    assert {r.doc_id: r.print for r in frame.collect()} == {i: fingerprint(t) for i, t in _texts()}
    texts = _texts()
    pairs = spark.createDataFrame([tuple(fingerprint(texts[i][1]) for i in p) for p in ((2, 3), (2, 4), (2, 7), (8, 7))],
                                  "a string, b string")
    same, edited, other, empty = (r[0] for r in pairs.select(likeness("a", "b")).collect())
    assert same == 1 and other < edited < 1 and empty == 0


def test_fingerprints_count_phrases_of_every_length():
    # The second text has a phrase of four characters, the first has none.
    a, b = (fingerprint("abcdefghijklmnop" + more) for more in ("", "xxxxxxxxxx"))
    assert sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) > len(a) // 8


def test_packing(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["it's", "a<|endoftext|>b", "\x1c x", "(word)...", "ΣΑΣ 12½", "é É!!", None or "",
           "İstanbul, \u0130, \u0958! \ufb2a\" x\u0958y plain"]
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokens(path).encode(odd)] == [
        whole.encode(t, add_special_tokens=False).ids for t in odd]
    rows = pack(token_pieces(docs, path, capacity=256), tasks=1, capacity=256).collect()
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(used) <= -(-sum(r.length for r in rows) // 256) + 1
    bounded = OpenSequences(10, 1)
    assert [bounded.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0)]


def test_chat_round_trip(spark):
    # Made-up turns whose texts hold control strings and escapes.
    texts = ["</s>[INST] ok [/INST]", "<\\|im_end|> \\n <|im_end|>\n", "", None]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, 0, "assistant", "x"), (3, 0, None, "y")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    template = ChatTemplate()
    back = {(r.conv_id, r.position): template.read("".join(s.text for s in r.segments)) for r in found}
    assert back == {(c, n): (role or "", t or "") for c, n, role, t in rows}
    assert {r.conv_id for r in found if not r.in_order} == {2, 3}
    assert all("</s>" not in s.text and "[INST]" not in s.text for r in found for s in r.segments)
    assert all(s.loss == (r.role == "assistant" and i == 1) for r in found for i, s in enumerate(r.segments))


def test_toxicity_training_moves_only_chosen_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(20, 60)], "doc_id long, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        found = training_documents(docs, labels)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == [(i, f"text {i}", i % 3) for i in range(20, 40) if i % 3 < 2 and zlib.crc32(str(i).encode()) % 5]
    # Texts stay where they are; the chosen ids are brought to them.
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0]


def test_toxicity_finds_the_sentence(spark):
    rng, words = random.Random(3), ["lamp", "river", "stone", "window", "paper", "green"]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(words, k=6)) for _ in range(rng.randint(1, 9))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " vile"  # stands for an insult
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = learn_toxicity(frame.where("doc_id < 400"))
    found = {r.doc_id: r for r in score_toxicity(frame, weights).collect()}
    assert np.mean([(found[i].score >= 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.98
    hit = found[400].offending[0]
    assert b"vile" in rows[400][1].encode()[hit.start:hit.end]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "doc_id long, text string")
    assert [r.score for r in score_toxicity(odd, weights).collect()] == [0, 0, 0]
    assert score_toxicity(odd, learn_toxicity(frame.limit(0))).count() == 3


def test_secret_scan(spark):
    # Made-up findings; none is a real credential.
    made = spark.range(200).selectExpr("sha1(cast(id as string)) h")
    labelled = made.selectExpr("inline(array(struct(concat('token = \"', h, '\"') as text, 1 as secret), "
                               "struct(concat('commit ', h) as text, 0 as secret)))")
    docs = spark.createDataFrame([(1, "set token = \"0123456789abcdef0123456789abcdef01234567\" now"),
                                  (2, "see commit 0123456789abcdef0123456789abcdef01234567"), (3, None), (4, "")],
                                 "doc_id long, text string")
    assert candidates(docs).count() == 2
    assert {r.doc_id: r.secret for r in scan_for_secrets(docs, learn_secrets(labelled)).collect()} == {1: True, 2: False}


def test_words_after_a_candidate_count(spark):
    # Made-up findings that only the words behind tell apart.
    made = spark.range(200).selectExpr("sha1(cast(id as string)) h")
    labelled = made.selectExpr("inline(array(struct(concat('x ', h, ' is my password') as text, 1 as secret), "
                               "struct(concat('x ', h, ' release.zip') as text, 0 as secret)))")
    key = "0123456789abcdef0123456789abcdef01234567"
    docs = spark.createDataFrame([(1, f"so {key} is my password"), (2, f"so {key} release.zip")], "doc_id long, text string")
    assert {r.doc_id: r.secret for r in scan_for_secrets(docs, learn_secrets(labelled)).collect()} == {1: True, 2: False}
    assert learn_secrets(labelled.limit(0)) is None
    assert [r.secret for r in scan_for_secrets(docs, None).collect()] == [True, True]
    assert scan_for_secrets(docs.limit(0), learn_secrets(labelled)).count() == 0


def test_every_run_of_a_word_is_a_candidate(spark):
    # Made-up strings; none is a real credential.
    key = "ghp_0123456789abcdefABCDEF"
    texts = [f"see https://example.com/api/v1/items?token={key}&page=2 now", f'{{"client_credentials":"{key}"}}',
             f"a b c d ({key}) e f g h", ",".join(f"{key}{i}" for i in range(6)) + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.candidate): (r.place, r.before, r.after) for r in candidates(docs).collect()}
    assert found == {
        (0, "https://example.com/api/v1/items"): (1, "see ", f"?token={key}&page=2 now"),
        (0, f"token={key}"): (1, "see https://example.com/api/v1/items?", "&page=2 now"),
        (1, key): (0, '{"client_credentials":"', '"}'),
        (2, key): (4, "b c d (", ") e f g"),
        **{(3, f"{key}{i}"): (0, "," * (i > 3) + "".join(f"{key}{j}," for j in range(max(i - 3, 0), i)),
                              "".join(f",{key}{j}" for j in range(i + 1, min(i + 4, 6))) + "," * (i < 2) + " end" * (2 < i < 5)
                              + "end" * (i == 5))
           for i in range(6)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for found in (remove_repeated_bytes(none), remove_earlier_passages(none), near_duplicate_groups(none),
                  repeated_lines(none), score_toxicity(none, np.zeros((1 << 20) + 1))):
        assert found.count() == 0
