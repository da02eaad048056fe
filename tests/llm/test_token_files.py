import io
import os
import zlib

import numpy as np
import pytest
import zstandard

from locusweave.llm.token_files import WordEncoder, read_file, read_token_files, write_file, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "Hello, world!  it's  2 o'clock\n\nNew\tline", "ÉCOLE İstanbul ΣΑΣ é a ́b", "<|endoftext|> x<|startoftext|>y",
    "  \x1c \x85 　 odd spaces", "no" * 5000, "word " * 3000, "Hello", "Hello", "日本語 🙂", "don't we'll ... ''' 's",
    "The, (the) the. THE! 'the, ,'s word.' x<|endoftext|> .<|endoftext|>. ªº ǅ ŉ ß... ,é́ a_b __init__ 3.14, 2nd ..É!! ﬁ",
]


def plain(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2]


def test_cached_words_give_the_ids_of_the_whole_text():
    encoder = WordEncoder(TOKENIZER, 2, cached_characters=50)
    for text in TEXTS * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)


def test_round_trip_of_all_documents(spark, tmp):
    rows = [(50 - 3 * i, t, 0) for i, t in enumerate(TEXTS)] + [(50, "twice", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    files = write_token_files(docs, f"{tmp}/tokens", TOKENIZER, 2)
    got = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()))
    expected = sorted((d is not None, d or 0, len(plain(t)), zlib.crc32(np.array(plain(t), "<u4").tobytes())) for d, t, _ in rows)
    assert [(d is not None, d or 0) for _, d, _, _ in got] == [x[:2] for x in expected]
    assert sorted((d is not None, d or 0, n, c) for _, d, n, c in got) == expected
    assert [s for s, *_ in got] == [sum(x[2] for x in got[:i]) for i in range(len(got))]


def test_single_documents_checksums_and_plain_zstandard(tmp):
    data = [(i, np.arange(i * 10, dtype="<u4").tobytes()) for i in range(5)]
    path = f"{tmp}/a/b.zst"
    assert write_file(path, iter(data)) == (5, sum(len(d) for _, d in data))
    assert [(i, at, len(ids)) for i, at, ids in read_file(path, {3})] == [(3, 30, 30)]
    with open(path, "rb") as f:
        raw = bytearray(f.read())
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read() == b"".join(d for _, d in data)
    raw[-10] ^= 1  # deliberately damaged checksum of the last document
    with open(path, "wb") as f:
        f.write(raw)
    with pytest.raises(ValueError):
        list(read_file(path))


def test_empty_table(spark, tmp):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, f"{tmp}/none", TOKENIZER, 2)).count() == 0
