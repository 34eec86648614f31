"""Token ids written, indexed and read back, against encoding each text by itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from shelfscope.llm.perfect_hash import PerfectHash
from shelfscope.llm.token_store import TokenStore, write_token_store


def small_tokenizer(abc: int = 41) -> str:
    """A character tokenizer that drops white space and lower-cases; built for the test, not trained."""
    vocabulary = {c: i for i, c in enumerate("?abcdefghijklmnopqrstuvwxyzé.<>")}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary | {"ab": 40, "abc": abc}, merges=[("a", "b"), ("ab", "c")], unk_token="?"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return tokenizer.to_str()


@pytest.mark.parametrize("n", [0, 1, 63, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    rng = np.random.default_rng(n)
    first, second = rng.integers(0, 1 << 63, (2, n), np.uint64)
    hashed = PerfectHash.build(first, second)
    assert sorted(hashed(first, second).tolist()) == list(range(n))
    others = hashed(*rng.integers(0, 1 << 63, (2, 100), np.uint64))
    assert ((others >= -1) & (others < max(n, 1))).all()
    assert hashed.words.nbytes * 8 <= 4 * n + 64 * 40


def test_equal_keys_are_an_error():
    same = np.array([7, 7], np.uint64)
    with pytest.raises(ValueError):
        PerfectHash.build(same, same)


@pytest.mark.parametrize("blanks_divide,abc", [(True, 41), (False, 70_000)])
def test_every_document_is_read_back(spark, scratch_dir, blanks_divide, abc):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcxyzÉ.", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = [(i * 7 - 50, text, "x") for i, text in enumerate(texts)]
    rows += [(None, "abc", "x"), (None, None, "x"), (5001, None, "x"), (5002, "", None), (5003, " \n\t ", "x"), (5004, "abc ab\n" * 200_000, "x")]
    rows += [(5005, "abc", "x")] * 3 + [(5005, "cab", "x")]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    store = write_token_store(documents, f"{scratch_dir}/store", small_tokenizer(abc), 2, blanks_divide, keys_of_a_part=20)
    got = store.read(store.keys).orderBy("start").collect()

    tokenizer = Tokenizer.from_str(small_tokenizer(abc))
    expected = {}
    for key, text, _ in rows:
        expected.setdefault(key, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    place, seen = 0, {}
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (place, len(ids))
        place += len(ids)
        seen.setdefault(row.doc_id, []).append(ids)
        assert row.copy == len(seen[row.doc_id]) - 1
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in expected.items()}
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))

    again = TokenStore(spark, f"{scratch_dir}/store")
    some = spark.createDataFrame([(5004, 0), (-50, 0), (5005, 3), (5005, 4), (123456, 0)], "doc_id long, copy int")
    assert {(r.doc_id, r.copy): zlib.crc32(r.ids) for r in again.read(some).collect()} == {
        (r.doc_id, r.copy): zlib.crc32(r.ids) for r in got if (r.doc_id, r.copy) in {(5004, 0), (-50, 0), (5005, 3)}
    }


def test_empty_table(spark, scratch_dir):
    documents = spark.createDataFrame([], "doc_id string, text string")
    store = write_token_store(documents, f"{scratch_dir}/store", small_tokenizer(), 2)
    assert store.read(store.keys).collect() == []
