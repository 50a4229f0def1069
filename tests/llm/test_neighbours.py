"""Neighbours by id, with ids that are far from evenly spread."""

from loglens.llm import neighbours


def test_next_over_several_blocks(spark):
    ids = [*range(0, 9000, 3), 10**15]
    frame = spark.createDataFrame([(i, f"text {i}") for i in [*reversed(ids), 9, 9]], "doc_id long, text string")
    rows = neighbours.with_next_heads(frame, "99").collect()
    assert {r.doc_id: r.next_id for r in rows} == dict(zip(ids, [*ids[1:], ids[0]], strict=True))
    assert len(rows) == len(ids) + 2 and all(r.head == f"text {r.next_id}" for r in rows)
    starts = neighbours.block_starts(frame)
    assert 40 <= len(starts) <= 55 and starts[0] == 0


def test_heads(spark):
    frame = spark.createDataFrame([(7, "abcdef"), (2, None), (2, None), (None, "xy")], "doc_id long, text string")

    def heads(rows):
        return sorted(((r.doc_id, r.text, r.next_id, r.head) for r in neighbours.with_next_heads(rows, "2").collect()), key=str)

    assert heads(frame) == [(2, "", 7, "ab"), (2, "", 7, "ab"), (7, "abcdef", 2, ""), (None, "xy", None, "")]
    assert heads(frame.where("doc_id = 7")) == [(7, "abcdef", 7, "ab")]
    assert heads(frame.limit(0)) == []
