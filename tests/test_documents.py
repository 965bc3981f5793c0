"""Documents: DOCX parsing, chunking laws, the splitter's properties, search and RAG assembly."""

from __future__ import annotations

import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from spokeline.operators import rag

W_NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def _docx(body: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", f'<?xml version="1.0"?><w:document {W_NS}><w:body>{body}</w:body></w:document>')
    return buf.getvalue()


def _p(text: str, style: str | None = None) -> str:
    ppr = f'<w:pPr><w:pStyle w:val="{style}"/></w:pPr>' if style else ""
    return f"<w:p>{ppr}<w:r><w:t>{text}</w:t></w:r></w:p>"


PAGE_BREAK = '<w:p><w:r><w:br w:type="page"/></w:r></w:p>'


def _strip_markdown(s: str) -> str:
    s = re.sub(r"(?m)^(#{1,6} |- )", "", s)
    return re.sub(r"\s", "", s)


def test_context_and_prompt_rendering(spark):
    questions = spark.createDataFrame([(1, "Q1?"), (2, 'with "quotes" \\ back')], "question_id long, question_text string")
    hits = spark.createDataFrame(
        [(1, 2, None, "second"), (1, 1, 0, "first")], "question_id long, rank long, page_index long, chunk_text string"
    )
    ctx = {r.question_id: r for r in rag.contexts(questions, hits).collect()}
    assert ctx[1].context == "[page_index=0]\nfirst\n\n---\n\nsecond" and ctx[1].n_hits == 2
    assert ctx[2].context == "" and ctx[2].n_hits == 0
    prompts = questions.join(rag.contexts(questions, hits), "question_id").select(
        "question_id", rag.final_prompt(F.col("question_text"), F.col("context")).alias("p")
    )
    p = {r.question_id: r.p for r in prompts.collect()}
    assert p[2].endswith(rag.NOTHING_FOUND) and 'with "quotes" \\ back' in p[2]
    assert p[1].index(rag.QUESTION_HEADING) < p[1].index(rag.EXCERPTS_HEADING) < p[1].index("first")


def test_blocked_search_equals_brute_force(spark):
    import numpy as np

    from spokeline.operators.vectors import nearest

    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(90, 5)).round(1)
    vecs[7] = 0.0  # a zero vector is never a query or a candidate
    vecs[11] = vecs[12]  # an exact tie
    rows = [(i, i % 3 if i % 10 else None, [float(x) for x in v]) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = nearest(df.withColumnRenamed("vec_id", "query_id"), df, 4, "query_id", ["vec_id"],
                  group=(F.col("label"), F.col("label")), exclude_same=("query_id", "vec_id"), block_rows=7)
    got = sorted((r.query_id, r.rank, r.vec_id) for r in got.collect())
    want = []
    norms = np.linalg.norm(vecs, axis=1)
    for i in range(90):
        if norms[i] == 0 or rows[i][1] is None:
            continue
        cands = [(-(vecs[i] @ vecs[j]) / (norms[i] * norms[j]), j) for j in range(90)
                 if j != i and norms[j] > 0 and rows[j][1] == rows[i][1]]
        for r, (_, j) in enumerate(sorted(cands)[:4], start=1):
            want.append((i, r, j))
    assert got == sorted(want)
