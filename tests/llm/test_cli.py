import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heatrun.llm.cli import main
from tests.llm.corpora import prose

RNG = random.Random(15)
COPIED, ITEM = prose(RNG, 40), prose(RNG, 10)
# The password, web page and conversation are synthetic test data.
TEXTS = [COPIED, COPIED, ITEM, "password=made-up-123"]
TABLES = {
    "documents": {"doc_id": [1, 2, 3, 4], "text": TEXTS},
    "benchmark": {"item_id": [9], "text": [ITEM]},
    "pages": {
        "page_id": [1],
        "url": ["https://a.example/"],
        "html": ["<nav>Menu</nav><p>Story</p>"],
    },
    "conversations": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "who": ["Kim", "Lou"],
        "text": ["Hi", "Hello"],
    },
    "embeddings": {
        "vec_id": [0, 1, 2],
        "embedding": [[1.0, 0.0], [1.0, 1.0], [0.75, 0.0]],
        "label": [7, 7, 8],
    },
    "encoded": {"ids": [np.array([15496, 995], "<u4").tobytes()]},
}


@pytest.fixture
def run(spark, tmp_path):
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)

    def run_command(command, column):
        main(
            [
                *(
                    str(tmp_path / arg) if arg in TABLES else arg
                    for arg in command.split()
                ),
                str(tmp_path / "out"),
            ]
        )
        return sorted(pq.read_table(tmp_path / "out")[column].to_pylist())

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("articles pages", "text", ["Story"]),
        ("negatives embeddings", "negative_id", [2]),
        ("compress --parts 2 embeddings", "code", [b"\0\0", b"\0\1", b"\2\0"]),
        ("encode documents", "doc_id", [1, 2, 3, 4]),
        ("decode encoded", "text", ["Hello world"]),
        ("quality documents", "kept", [False, False, True, True]),
        ("classes --width 4 documents", "component_id", [1, 1, 3, 4]),
        ("deduplicate --threshold 0.9 documents", "doc_id", [1, 3, 4]),
        ("substrings --length 50 documents", "text", ["", *TEXTS[1:]]),
        ("leaks documents benchmark", "doc_id", [3]),
        ("decontaminate documents benchmark", "doc_id", [1, 2, 4]),
        ("redact documents", "text", [*TEXTS[:3], "password=[REDACTED]"]),
        ("chat --speaker who conversations", "participant", ["Kim", "Lou"]),
        ("lengths documents", "total_docs", [4, 4, 4]),
        ("shard --shards 2 documents", "shard", [0, 1, 1, 1]),
    ],
)
def test_command_writes_expected_output(run, command, column, expected):
    assert run(command, column) == sorted(expected)


def test_packed_sequences_contain_all_token_ids(run, encode):
    sequences = np.array(
        [
            np.frombuffer(ids, "<u4")
            for ids in run("pack --window 64 --end-id 7 documents", "ids")
        ]
    )
    assert sequences.shape[1] == 64
    assert sorted(sequences[sequences > 0]) == sorted(
        token_id for text in TEXTS for token_id in (*encode(text), 7)
    )


def test_fails_fast_if_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        main(["deduplicate", str(tmp_path / "absent"), str(tmp_path)])
