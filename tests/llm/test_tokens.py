import os
import zlib
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from reknock.llm.packing import (
    minimum_slack_bins,
    pack_documents,
    compute_piece_checksums,
)
from reknock.llm.token_files import read_token_files, write_token_files
from reknock.llm.tokens import DEFAULT_TOKENIZER, Lexicon, TokenEncoder
from tests.compare import to_multiset, to_records
from tests.llm.made_up import document, edge_case_documents, prose, table

ROWS = [
    *(document(n * 37 % 200, prose(n, 1 + n * 7 % 90)) for n in range(200)),
    *edge_case_documents(),
]


def load(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of() -> dict[int | None, list[int]]:
    encode = load(DEFAULT_TOKENIZER).encode
    return {
        r["doc_id"]: [*encode(r["text"] or "", add_special_tokens=False).ids, 2]
        for r in ROWS
    }


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer = load(name)
    lexicon = Lexicon(tokenizer.to_str(), max_bytes=300)
    fragments = [
        *"aZéÞß7'.,Σİ中🙂 \n\t\x0b\x1c\x00́ \u0085",
        "'s",
        "the",
        "<|endoftext|>",
    ]

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = lexicon.encode(pa.array(["skipped", *texts])[1:])
        actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_token_files_round_trip_when_every_task_is_retried(
    spark, tmp_path, ids_of, configure
):
    class FailOnceEncoder(TokenEncoder):
        def encode(self, texts):
            yield from super().encode(texts)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    output_dir = tmp_path / "token files"
    write_token_files(table(spark, ROWS), str(output_dir), FailOnceEncoder(spark))

    sorted_doc_ids = [
        None,
        *sorted(row["doc_id"] for row in ROWS if row["doc_id"] is not None),
    ]
    starts = accumulate((len(ids_of[n]) for n in sorted_doc_ids), initial=0)
    expected = [
        (n, start, len(ids_of[n]), np.array(ids_of[n], "<u4").tobytes())
        for n, start in zip(sorted_doc_ids, starts)
    ]
    assert (
        sorted(
            read_token_files(spark, str(output_dir)).collect(), key=lambda r: r.start
        )
        == expected
    )

    shards = pq.read_table(output_dir / "manifest").sort_by("base").to_pylist()
    shard_tokens = [
        np.memmap(output_dir / f"{shard['name']}.bin", "<u2", "r") for shard in shards
    ]
    assert 1 < len(shards) < len(list(output_dir.glob("*.bin")))
    assert np.concatenate(shard_tokens).tolist() == [
        token for n in sorted_doc_ids for token in ids_of[n]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, ROWS), str(output_dir), TokenEncoder(spark))


def test_token_ids_exceeding_uint16_are_stored_as_uint32(spark, tmp_path: Path):
    encoder = TokenEncoder(spark, end_id=70_000)
    write_token_files(table(spark, [document(1, None)]), str(tmp_path), encoder)
    expected_bytes = (70_000).to_bytes(4, "little")
    assert [file.read_bytes() for file in tmp_path.glob("*.bin")] == [expected_bytes]
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, 1, expected_bytes)
    ]


def test_token_files_round_trip_empty_table(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), TokenEncoder(spark))
    assert read_token_files(spark, str(tmp_path)).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimizes_slack_over_remaining_items(lengths):
    bins = minimum_slack_bins(lengths, 20)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    for bin_index, items in enumerate(bins):
        longest, *others = sorted(
            (lengths[item] for item in sum(bins[bin_index:], [])), reverse=True
        )
        totals = [
            longest + sum(subset)
            for n in range(10)
            for subset in combinations(others, n)
        ]
        assert sum(lengths[item] for item in items) == max(
            total for total in totals if total <= 20
        )


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert len(minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)) == 2


def test_packing_includes_every_token_once_with_low_padding(spark, ids_of, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    packed_df = pack_documents(
        table(spark, ROWS), TokenEncoder(spark), 200, pool_tokens=4_000
    )
    sequences = to_records(packed_df)
    checksum_rows = []
    for sequence in sequences:
        expected_ids = []
        for piece in sequence["pieces"]:
            ids = ids_of[piece["doc_id"]][
                piece["start"] : piece["start"] + piece["length"]
            ]
            assert piece["offset"] == len(expected_ids)
            expected_ids += ids
            checksum = zlib.crc32(np.array(ids, "<u4"))
            checksum_rows.append(
                piece | {"sequence_id": sequence["sequence_id"], "ids_crc32": checksum}
            )
        assert np.frombuffer(sequence["token_ids"], "<u4").tolist() == expected_ids
        assert (
            sequence["padding"]
            == (200 - len(expected_ids) if len(expected_ids).bit_count() > 1 else 0)
            >= 0
        )

    token_counts = [(row["doc_id"], len(ids_of[row["doc_id"]])) for row in ROWS]
    expected_pieces = [
        {
            "doc_id": n,
            "start": start,
            "length": min(200, size - start),
            "doc_tokens": size,
        }
        for n, size in token_counts
        for start in range(0, size, 200)
    ]
    assert to_multiset(checksum_rows, *expected_pieces[0]) == to_multiset(
        expected_pieces
    )
    assert to_multiset(
        compute_piece_checksums(packed_df), *checksum_rows[0]
    ) == to_multiset(checksum_rows)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(s["padding"] for s in sequences) < 0.1 * sum(
        size for n, size in token_counts if n != -6
    )


def test_sequence_ids_follow_input_order(spark):
    rows = [document(n, prose(n, 1 + n * 7 % 150)) for n in range(60)]
    sequences = to_records(
        pack_documents(table(spark, rows).coalesce(1), TokenEncoder(spark), 200)
    )
    sorted_sequences = sorted(sequences, key=lambda sequence: sequence["sequence_id"])
    longest_pieces = [
        max(sequence["pieces"], key=lambda piece: piece["length"])
        for sequence in sorted_sequences
    ]
    positions = [(piece["doc_id"], piece["start"]) for piece in longest_pieces]
    assert len(positions) > 10 and positions == sorted(positions)
