import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowguard.llm import dac
from flowguard.llm.queries import tokenizer_file
from flowguard.llm.token_store import TokenStore
from flowguard.session import session_settings
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import make_df, sort_rows, rows


def generate_skewed_numbers(count, max_bits):
    rng = np.random.default_rng(count)
    bit_widths = np.minimum(rng.geometric(0.2, count), max_bits)
    return rng.integers(0, 2**bit_widths).astype(np.uint32)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 511, 512, 513, 5000])
@pytest.mark.parametrize("top_bits", [0, 16, 32])
def test_dac_round_trips_by_index_and_slice(count, top_bits):
    numbers = generate_skewed_numbers(count, top_bits)
    words = dac.encode(numbers)
    reader = dac.DacReader(lambda start, size: words[start : start + size])
    assert [reader[index] for index in range(len(reader))] == numbers.tolist()
    for start, stop in [(0, count), (count, count), (count // 3, count - count // 5)]:
        assert reader.slice(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(IndexError):
        reader[count]


def test_dac_is_compact_and_random_access_reads_few_words():
    numbers = np.append(generate_skewed_numbers(200_000, 32), np.uint32(2**32 - 1))
    words, read_sizes = dac.encode(numbers), []
    reader = dac.DacReader(
        lambda start, size: read_sizes.append(size) or words[start : start + size]
    )
    assert 64 * len(words) < 9 * len(numbers)
    read_sizes.clear()
    assert reader[200_000] == 2**32 - 1
    assert sum(read_sizes) <= 12 * len(dac.find_optimal_widths(numbers))


def test_store_round_trips_tokens_in_doc_id_order(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    store_dir = tmp_path / "a störe"
    input_rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 3 * n)) for n in range(120)),
    ]
    random.Random(0).shuffle(input_rows)
    docs = documents(spark, input_rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenStore.write(
            docs, str(store_dir), tokenizer_path, end_id=2, shard_tokens=2000
        )
    (store_dir / "shards" / "left-by-a-lost-task.dac").write_bytes(b"TOKDAC01")
    store = TokenStore(spark, str(store_dir))
    assert store.index.count() > 16

    stored = store.documents().orderBy("start").collect()
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (i, (*encode(text or "", add_special_tokens=False).ids, 2))
        for i, text in input_rows
    ]
    assert sort_rows(zip([row.doc_id for row in stored], ids)) == sort_rows(expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    assert [row.n_tokens for row in stored] == list(map(len, ids))
    assert [row.start for row in stored] == np.cumsum([0, *map(len, ids)])[:-1].tolist()

    stream = np.concatenate(ids).tolist()
    valid_positions = [0, 0, *range(1, len(stream), 997), len(stream) - 1]
    positions_df = make_df(
        spark,
        [(p,) for p in [*valid_positions, None, -1, len(stream)]],
        "position bigint",
    )
    assert rows(store.tokens_at(positions_df)) == [
        (p, stream[p]) for p in valid_positions
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(store_dir), tokenizer_path, end_id=2)


def test_empty_input(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert store.documents().count() == 0
