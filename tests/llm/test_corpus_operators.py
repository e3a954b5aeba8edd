"""Corpus operators against plain restatements of their results, on made-up rows and odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlake.llm import chat, exact, fmindex, html, jaccard, mixing, packing, quality, repeats, toxicity, warc
from courtlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, kept string"


def made_texts() -> list[str | None]:
    """Made-up documents: unique ones, exact and near copies, shared passages, and odd texts."""
    chance = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    texts: list[str | None] = [" ".join(chance.choices(words, k=chance.randint(1, 90))) for _ in range(60)]
    passage = " ".join(chance.choices(words, k=30))
    texts += [f"{' '.join(chance.choices(words, k=15))} {passage} {' '.join(chance.choices(words, k=9))}" for _ in range(12)]
    for base in texts[:10]:
        changed = base.split()
        changed[len(changed) // 2] = "changed"
        texts += [base, base.replace(" ", "\n"), " ".join(changed), base.upper()]
    return [*texts, None, "", "  \t", "one", "é ü x", f"{passage} {passage}", "a " * 60, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en", "hot" if n % 3 else None, "clash") for n, text in enumerate(made_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))


def test_exact_copies_keep_the_smallest_id(docs, rows):
    digests = exact.with_digest(docs)
    got = exact.mark_copies(digests, exact.frequent_winners(digests)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = Counter((doc_id, ids[0], len(ids)) for ids in groups.values() for doc_id in ids)
    assert Counter((row.doc_id, row.keep_id, row.group_size) for row in got) == expected
    assert sum(row.kept for row in got) == len(groups)
    assert exact.drop_exact_copies(docs).columns == docs.columns


def test_near_copies_equal_all_pairs(docs, rows):
    sets = []
    for row in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), row.text or ""))
        sets.append({tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(rows)))

    def root(at):
        while parent[at] != at:
            at = parent[at]
        return at

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = Counter((row.doc_id, len(sets[at]), rows[root(at)].doc_id) for at, row in enumerate(rows))
    assert Counter(map(tuple, jaccard.near_copies(docs).collect())) == expected


def test_short_texts_link_to_longer_near_copies(spark):
    """Made-up texts of 32 shingles, each with a copy that has 10 more."""
    chance = random.Random(11)
    texts = [" ".join(f"w{chance.randrange(10**9)}" for _ in range(46)) for _ in range(200)]
    rows = [row for n, text in enumerate(texts) for row in ((2 * n, " ".join(text.split()[:36])), (2 * n + 1, text))]
    got = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(row) for row in got} == {(n, 42 if n % 2 else 32, n - n % 2) for n in range(400)}


def test_loose_groups_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up copies of one text with 0 to 11 words replaced: only those with few replacements are similar."""
    chance = random.Random(7)
    base = [f"w{chance.randrange(10**9)}" for _ in range(180)]
    rows = []
    for n in range(600):
        words = list(base)
        for at in chance.sample(range(180), n % 12):
            words[at] = f"v{chance.randrange(10**9)}"
        rows.append((n, " ".join(words)))
    compared, near_pairs = [], jaccard.near_pairs

    def counted(parts, sets):
        pairs = near_pairs(parts, sets)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "near_pairs", counted)
    got = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in got if row.doc_id % 12 <= 4} == {0}
    assert compared[0] <= len(rows)


def scanned_for_repeats(rows) -> Counter:
    seen, expected = {}, Counter()
    for row in rows:
        words = WORD.findall(row.text or "")
        gone = [False] * len(words)
        for at in range(len(words) - repeats.WINDOW_WORDS + 1):
            place = (row.doc_id, at)
            if seen.setdefault(tuple(words[at:at + 20]), place) != place:
                gone[at:at + 20] = [True] * 20
        expected[row.doc_id, len(words), sum(gone), " ".join(word for word, out in zip(words, gone) if not out)] += 1
    return expected


def test_repeated_passages_equal_a_scan_in_order(docs, rows):
    got = repeats.remove_repeats(docs).collect()
    assert Counter((row.doc_id, row.n_words, row.n_removed, row.kept) for row in got) == scanned_for_repeats(rows)


def test_no_index_outgrows_its_task_where_texts_share_a_passage(spark, monkeypatch):
    """Made-up texts that all quote one passage between words of their own."""
    chance = random.Random(3)
    own = lambda n: " ".join(f"w{chance.randrange(10**6)}" for _ in range(n))
    passage = own(40)
    docs = spark.createDataFrame([(n, f"{own(25)} {passage} {own(25)}") for n in range(300)], "doc_id long, text string")
    index_shard = repeats.shard_repeats

    def bounded(shard):
        assert len(shard) <= 40
        return index_shard(shard)

    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 20)
    monkeypatch.setattr(repeats, "shard_repeats", bounded)
    got = repeats.remove_repeats(docs).collect()
    assert Counter((row.doc_id, row.n_words, row.n_removed, row.kept) for row in got) == scanned_for_repeats(docs.collect())


def test_runs_of_first_texts_are_not_shuffled_to_leave_out_copies(spark, docs, monkeypatch):
    plans, shared_runs = [], repeats.shared_runs

    def seen(anchors):
        plans.append(anchors._jdf.queryExecution().toString())
        return shared_runs(anchors)

    monkeypatch.setattr(repeats, "shared_runs", seen)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        repeats.remove_repeats(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans and "Exchange" not in plans[0]


def test_word_index_finds_all_but_the_first_window():
    codes = np.array([1, 2, 3, 1, 2, 0, 1, 2, 3, 0, 3, 1, 2, 0])
    assert sorted(fmindex.earlier_matches(codes, 2)) == [3, 6, 7, 10, 11]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in connected_components(links).collect()} == {(n, 1) for n in range(1, 41)}


def test_packing_returns_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.token_pieces(docs, path, length=64), groups=2, length=64)
    pieces = defaultdict(list)
    for row in packed.collect():
        pieces[row.sequence_id].append((row.offset, row.length))
    for places in pieces.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    by_doc = defaultdict(dict)
    for row in packed.collect():
        by_doc[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
    for row in rows:
        ids = [id_ for _, part in sorted(by_doc[row.doc_id].items()) for id_ in part]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_open_sequences_close_the_fullest():
    held = packing.OpenSequences(10, 2)
    assert [held.place(size) for size in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]


def test_revisits_refer_to_the_smallest_page_and_restore(spark):
    body = "<p>" + "same " * 40 + "\r\n\r\nWARC/1.0\r\n</p>"  # made up: imitates the start of a record
    pages = spark.createDataFrame([(4, "u", body), (2, None, body), (9, "v", body), (1, "s", "tiny"), (3, "s", "tiny"), (5, "n", None)],
                                  "page_id long, url string, html string")
    records = warc.archive_pages(pages)
    assert {(r.record_id, r.record_type, r.refers_to) for r in records.collect()} == {
        (2, "response", None), (4, "revisit", 2), (9, "revisit", 2), (1, "response", None), (3, "response", None), (5, "response", None)}
    restored = {r.record_id: bytes(r.payload).decode() for r in warc.restore_payloads(records).collect()}
    assert restored == {4: body, 2: body, 9: body, 1: "tiny", 3: "tiny", 5: ""}


def test_chat_round_trip_with_attachments(spark):
    texts = [r"a\<|im_end|>" + "\n", "<|image|>", None, "\\", "<\\|"]  # made up: imitate control strings
    turns = [(1, n, role, [("text", text, None, None), ("image", None, f"i{n}", 2.0)])
             for n, (role, text) in enumerate(zip(["user", "assistant", None, "assistant", "a\nb"], texts))]
    formatted = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}"))
    row = formatted.select(chat.read_turns(F.col("formatted")).alias("turns"), "attachments").first()
    assert [(turn.role, turn.text) for turn in row.turns] == [(role or "", (text or "") + "<|image|>") for _, _, role, ((_, text, _, _), _) in turns]
    assert [(part.ref, part.tokens) for part in row.attachments] == [(f"i{n}", 512) for n in range(5)]


def test_mix_keeps_every_document_and_limits_repetition(docs):
    sized = mixing.sized_documents(docs.where("doc_id is not null"))
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sized))
    times = Counter(row.doc_id for row in mixed.collect())
    assert set(times) == {row.doc_id for row in sized.collect()}
    assert max(times.values()) <= 4  # twice, for the row that is there twice


def test_quality_measures_equal_a_plain_count(docs, rows):
    got = {row.doc_id: row for row in quality.measures(docs).collect()}
    for row in rows:
        words, lines = WORD.findall(row.text or ""), [line for line in (row.text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[at:at + 8]) for at in range(len(words) - 7))
        covered = {at + k for at in range(len(words) - 7) if windows[tuple(words[at:at + 8])] > 1 for k in range(8)}
        assert (got[row.doc_id].n_words, got[row.doc_id].n_dup_lines, got[row.doc_id].n_repeat_words) == (
            len(words), len(lines) - len(set(lines)), len(covered))


def test_page_scanner_reads_blocks_and_references():
    page = html.Page('<title>t</title><p class="a">x &amp;\n y<br>z<p>b<script>var t="</p>";</script><ul><li>1<li>2</ul>')
    assert list(page.texts.values()) == ["x & y z", "b", "1", "2"]
    assert html.Page("").texts == {}


def test_page_scanner_reads_on_after_a_self_closed_drawing():
    page = html.Page('<svg/><svg class="icon" data-of="a=b"/><article><p>one</p></article><svg width=9/><text>drawn</text></svg><p>two</p>'
                     '<script src="a"/>hidden</script><svg />three')
    assert list(page.texts.values()) == ["one", "two", "three"]


def test_toxicity_learns_and_handles_one_class(spark):
    chance = random.Random(1)
    words = ["fine", "day", "river", "stone", "walk", "green"]
    texts = [" ".join(chance.choices(words, k=20)) for _ in range(80)]
    toxic = np.arange(80) % 4 == 0
    texts = [f"{text} awfulword" if bad else text for text, bad in zip(texts, toxic)]
    scored = toxicity.with_score(spark.createDataFrame([("an awfulword here",), ("a fine day",), (None,), ("",)], "text string"),
                                 toxicity.fit_weights(texts, toxic)).collect()
    assert scored[0].score >= toxicity.THRESHOLD and all(row.score < 0.5 for row in scored[1:])
    assert len(toxicity.fit_weights(["a"], np.array([False]))) == 1


def test_toxicity_fits_in_little_memory():
    """Made-up texts; the n-grams that tell most are the same as by weighing all buckets at once."""
    texts = [f"text {n} of {n * n} {'awfulword' if n % 4 == 0 else 'fine day'}" for n in range(80)]
    tracemalloc.start()
    try:
        model = toxicity.fit_weights(texts, np.arange(80) % 4 == 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 64e6
    counts = np.zeros((2, 1 << toxicity.BUCKET_BITS), int)
    for n, text in enumerate(texts):
        counts[int(n % 4 == 0)][np.unique(np.concatenate(list(toxicity.gram_buckets(text))))] += 1
    gain = toxicity.log_ratio(counts, np.array([60, 20]))[1] * (counts.sum(axis=0) >= 3)
    best = np.argsort(-gain, kind="stable")[:toxicity.MODEL_GRAMS]
    assert model["bucket"].tolist() == [*np.sort(best[gain[best] > 0]), -1]


def test_near_copies_hash_texts_in_a_stage_of_their_own(docs, monkeypatch):
    """However few texts are chosen, no task tests ids and hashes texts at once, each in a Python worker."""
    monkeypatch.setattr(jaccard, "written", lambda df, name: df)
    chosen = docs.select("doc_id", F.lit(1).alias("row"), F.lit(b"").alias("set_digest")).limit(3)
    plan = jaccard.shingles_of(docs, chosen)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_held_out_toxicity_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [row.predicted for row in held if row.toxic]
    wrong = [row.predicted for row in held if not row.toxic]
    assert sum(caught) >= 0.75 * len(caught) and sum(wrong) <= 0.01 * len(wrong)
