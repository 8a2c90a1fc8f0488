"""Token counts and piece codes against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from transitlake.llm import sentencepiece_codec, token_counts

# Made-up texts with the spacing, scripts and special strings that tokenizers treat in their own ways.
TEXTS = ["", " ", "Plain words, and more words.", " leading", "trailing  ", "two  spaces\n\n and\tlines \n x", "it's we'll 'tis",
         "mixed é ñ ß 漢字 テスト 😀 \u00a0 x", "a<|endoftext|>b", "1234 5,6 ½ ²", "x" * 300, "\x1c y \x85 z", "Ա Բ \u0560\u058b",
         "word " * 200, "end\r\n"]


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(99, None, 0), (99, None, 0)],
                                 "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len(text.encode()), want > 100), text
    assert (got[99].n_tokens, got[99].n_bytes, got[99].over_limit) == (0, 0, False)
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


@pytest.fixture(scope="module")
def entries():
    with open(sentencepiece_codec.vocabulary_path(), "rb") as file:
        return sentencepiece_codec.load_entries(file.read())


def test_codes_are_the_best_and_decode_again(entries):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(sentencepiece_codec.vocabulary_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, (_, score, _) in zip(model.pieces, entries):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    codec = sentencepiece_codec.UnigramCodec(entries)
    for text, ids in zip(TEXTS, codec.encode(TEXTS)):
        best = library.encode(text)
        ids = ids.tolist()
        assert codec.decode(ids) == text
        assert ids == best or (len(ids) == len(best) and sorted(ids) == sorted(best)), text  # equally good orders


def test_long_words_take_seconds(entries):
    """Runs without a space are encoded one by one, with the result that short words get."""
    codec = sentencepiece_codec.UnigramCodec(entries)
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinrst漢é😀") for _ in range(length)) for length in (1, 7, 40, 300)]
    for word, ids in zip(words, codec._lattice(words)):
        together, alone = (np.frombuffer(b, np.int32) for b in (ids, codec._lone_word(word)))
        assert codec.scores[together].sum() == pytest.approx(codec.scores[alone].sum(), rel=1e-5)
        assert codec.raw[alone].sum() == word.encode()
    started = time.monotonic()
    for text in ("x" * 1_000_000, "".join(rng.choice("aeinrst") for _ in range(300_000))):
        assert codec.decode(codec.encode([text])[0]) == text
    assert time.monotonic() - started < 60


def test_codec_columns(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, piece_ids string")
    path = sentencepiece_codec.vocabulary_path()
    rows = {r.doc_id: r for r in sentencepiece_codec.decode_texts(
        sentencepiece_codec.encode_texts(docs, path), path).collect()}
    assert (rows[1].decoded, rows[2].piece_ids, rows[2].decoded, rows[3].piece_ids) == ("some text", None, None, [])
    checked = {r.doc_id: r.round_trip for r in sentencepiece_codec.with_checked_pieces(docs).collect()}
    assert checked == {1: True, 2: None, 3: True}
