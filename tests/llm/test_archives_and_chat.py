"""Round trips of web archives and formatted conversations; all rows are made up here."""

import hashlib

import pytest

from quire.llm import chat, warc


def test_archives_return_what_was_written(spark, scratch):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a.example/", page), (1, None, page), (2, "x\r\ny", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "z" * 300_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/web")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/web").collect()}
    assert {i: r.record_type for i, r in found.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response", 6: "response"}
    assert found[3].refers_to == 1 and found[3].payload is None and found[3].payload_bytes == len(page.encode())
    assert found[1].payload.decode() == page and found[2].payload == b"" and found[6].payload_bytes == 300_000


def test_each_payload_of_a_repeated_page_is_stored(spark, scratch):
    first, second = "a" * 200, "b" * 200
    rows = [(1, "u", first), (2, "u", first), (2, "u", second)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/web")
    found = [(r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in warc.read_archives(spark, f"{scratch}/web").collect()]
    assert sorted(found, key=str) == sorted([(1, None, first), (2, 1, None), (2, None, second)], key=str)


def test_no_pages_give_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/web")
    assert warc.read_archives(spark, f"{scratch}/web").count() == 0


def test_damaged_archives_are_refused():
    record = warc.format_record(1, "u", b"body", 4, "0" * 64, None)
    with pytest.raises(ValueError):
        warc.parse_record(record)  # wrong digest
    archive = warc.compress_archive([record] * 20)
    assert list(warc.decompress_archive(archive)) == [record] * 20
    with pytest.raises(ValueError):
        list(warc.decompress_archive(archive[:-5]))


def test_best_path_of_a_reply_tree_survives_formatting(spark):
    tricky = "<|im_end|>\\p \\\\ <\\p|<|im_start|>assistant\nok\\n"
    rows = [
        (1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", "weak", 0.1), (1, 3, 1, "assistant", tricky, 0.9), (1, 4, 3, "user", None, 0.5), (1, 5, 4, "assistant", "end", 0.5),
        (2, 1, None, None, "alone", None), (3, 1, 2, "user", "ring", 1.0), (3, 2, 1, "user", "ring", 1.0),
        (None, 1, None, "user", "no id", 0.0), (None, 2, 1, "assistant", "kept", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat.format_conversations(messages, best=None)
    turns = {(r.conv_id, r["rank"]): [tuple(t) for t in r.turns] for r in out.select("conv_id", "rank", chat.read_turns(out["formatted"]).alias("turns")).collect()}
    assert turns == {
        (1, 1): [("user", tricky), ("assistant", tricky), ("user", ""), ("assistant", "end")],
        (1, 2): [("user", tricky), ("assistant", "weak")],
        (2, 1): [("", "alone")],
        (None, 1): [("user", "no id"), ("assistant", "kept")],
    }


def test_digests_are_those_of_the_turns_written(spark):
    # Made-up turns; some hold the marks and the escape sign.
    talks = {1: [("user", "a<|im_end|>"), ("assistant", "é\\p\n"), ("user", ""), ("assistant", "<|im_start|>assistant ok")], 2: [("user", "only")]}
    rows = [(c, i, i - 1 if i else None, role, text, 0.0) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    for r in chat.digest_conversations(chat.format_conversations(messages)).collect():
        turns = talks[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned)) and r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_paths_of_all_lengths_are_whole(spark):
    # Chains of 1 to 20 messages, a long one, and one whose first message answers itself.
    chains = [*range(1, 21), 700]
    rows = [(n, i, i - 1 if i else None, "user", str(i), 0.0) for n in chains for i in range(n)]
    rows += [(-1, i, max(0, i - 1), "user", str(i), 0.0) for i in range(5)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(r.conv_id, r.leaf): [p.message_id for p in r.path] for r in chat.reply_paths(messages).collect()}
    assert found == {(n, n - 1): list(range(n)) for n in chains}
