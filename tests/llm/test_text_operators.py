"""Tokenizers against their libraries, and classifiers on held-out texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from heliofeat.llm.language import fit_languages, label_languages, sample_by_language
from heliofeat.llm.piece_encoding import CharacterMap, PieceEncoder, encode_pieces
from heliofeat.llm.quality import fit_quality, score_quality
from heliofeat.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def texts():
    """Texts made up of troublesome characters."""
    draw = random.Random(1)
    odd = ["", None, " ", "  a  b ", "it's we'll 'S", "x<|endoftext|>y", "日本語 12²½", "a" * 3000, "\n\n a\t\r\n", "▁ ▁▁x", "😀é\u0000"]
    return odd + ["".join(draw.choices(" '\n\tabrevlstmd1é日!.▁", k=draw.choice([5, 60, 900]))) for _ in range(150)]


def test_pieces_equal_the_library_and_cover_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, ["doc_id"]).collect()
    for row in rows:
        source = (texts[row.doc_id] or "").encode()
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(source.decode(), add_bos=True, add_eos=True) and row.decoded == library.decode(ids)
        spans = zip(np.frombuffer(row.span_begins, "<u4"), np.frombuffer(row.span_ends, "<u4"))
        assert b"".join(source[a:b] for a, b in spans) == source


def test_character_map_equals_the_library_normaliser():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    encoder = PieceEncoder.__new__(PieceEncoder)
    encoder.rules, encoder.mark = model.normalizer_spec, "▁".encode()
    encoder.map = CharacterMap(encoder.rules.precompiled_charsmap)
    for text in ["Ｆｕｌｌ  width ", "é ﬁn ½", "㍿ ok　", "plain", "", "  "]:
        normalised, origin = encoder.normalise(text)
        assert normalised.decode() == library.normalize(text) and len(origin) == len(normalised) + 1


def test_token_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, ["doc_id"]).collect()
    assert all(r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) for r in rows)


def test_quality_and_language_on_held_out_texts(spark):
    # Two made-up languages; poor texts carry signs after every word.
    draw = random.Random(2)
    parts = {"aa": ["the", "ing", "ed", "on"], "bb": ["ción", "los", "que", "ar"]}
    text = lambda lang, good: " ".join("".join(draw.choices(parts[lang], k=2)) + ("" if good else "###") for _ in range(30))
    rows = [(i, lang, i % 2, text(lang, i % 2)) for i in range(400) for lang in [draw.choice(["aa", "bb"])]]
    table = spark.createDataFrame(rows, "doc_id long, lang string, label int, text string")
    fit, rest = table.where("doc_id < 300"), table.where("doc_id >= 300")
    scores = {r.doc_id: r.score for r in score_quality(rest, fit_quality(fit), ["doc_id"]).collect()}
    assert all((score > 0.5) == bool(i % 2) for i, score in scores.items())
    model = fit_languages(fit)
    assert all(r.lang == r.lang_pred for r in label_languages(rest, model, ["doc_id", "lang"]).collect())
    mixed = spark.createDataFrame([(text("aa", 1) + " " + text("bb", 1),), ("12 !",), (None,)], "text string")
    got = label_languages(mixed, model, ["text"]).collect()
    assert [s.lang for s in got[0].spans] == ["aa", "bb"]
    assert [(r.lang_pred, r.score) for r in got[1:]] == [("und", 0.0)] * 2
    assert fit_quality(fit.limit(0)) is None and fit_languages(fit.limit(0)) is None


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = spark.range(4003).selectExpr("id AS doc_id", "CASE WHEN id < 4000 THEN 'aa' WHEN id < 4002 THEN 'bb' END AS lang")
    picked = {r.lang: r["count"] for r in sample_by_language(rows, 500).groupBy("lang").count().collect()}
    assert picked.keys() == {"aa", "bb"} and picked["bb"] == 2 and 400 < picked["aa"] < 600
    assert sample_by_language(rows.limit(0), 500).count() == 0


def test_result_columns_replace_kept_ones_of_the_same_name(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    row = count_tokens(spark.createDataFrame([(1, "x", "one two")], "doc_id long, n_tokens string, text string"), path, ["doc_id", "n_tokens"]).head()
    assert (row.doc_id, row.n_tokens) == (1, 2)
