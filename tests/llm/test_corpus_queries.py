"""What the ready-made corpus queries return, on small made-up tables."""

from __future__ import annotations

import zlib

from lakelayers.llm import queries


def test_languages_and_audit_return_their_columns(spark, tmp_path):
    texts = {"en": "the cat and the dog of the house", "fr": "le chat et le chien de la maison"}
    rows = [(i, texts[lang], lang, f"s{i % 3}") for i in range(60) for lang in [["en", "fr"][i // 2 % 2]]] + [(60, None, "en", None), (61, "the dog", None, "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_languages(spark, str(tmp_path))
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    for r in found.collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.lang_pred == {60: "und", 61: "en"}.get(r.doc_id, rows[r.doc_id][2])
    audit = queries.source_audit(spark, str(tmp_path))
    assert dict(audit.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    # The text without a language is alone in its group: no other source, and no frequent term.
    assert {r.lang for r in audit.collect()} == {"en", "fr"}
