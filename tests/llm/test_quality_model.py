"""The quality model by its accuracy on held-out labels, and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from recordmatch.llm import jobs, quality_model


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = np.array([row.score for row in rows if row.quality == 1])
    bad = np.array([row.score for row in rows if row.quality == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.9


def test_odd_texts_have_scores(spark):
    """Made-up texts: clean ones of many words, junk of signs, and texts without words."""
    rows = [(i, " ".join(f"word{i * j % 97}" for j in range(50 + i)), 1) for i in range(40)]
    rows += [(100 + i, "$$$ ### " * (5 + i), 0) for i in range(20)] + [(200, None, None), (201, "", None), (201, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality_model.document_statistics(docs)
    model = quality_model.fit(measured.join(docs.select("doc_id", "quality"), "doc_id"), "quality")
    scored = quality_model.score(measured, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(row.predicted == (row.doc_id < 100) for row in scored if row.doc_id < 200)
    with pytest.raises(ValueError):
        quality_model.fit(measured.join(docs.where("quality = 1").select("doc_id", "quality"), "doc_id"), "quality")


def test_scores_by_the_density_formula(spark):
    """Scores of made-up statistics against Gaussian densities with explicit inverses and determinants."""
    draw, names = np.random.default_rng(3), quality_model.FEATURES
    size = len(names)
    classes = [draw.normal(k, 1 + k, (80 + 40 * k, size)) @ draw.normal(0, 1, (size, size)) for k in (0, 1)]
    rows = [(i, *map(float, x), k) for k in (0, 1) for i, x in enumerate(classes[k], 1000 * k)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", *(f"{name} double" for name in names), "label int"]))
    got = {r.doc_id: r.score for r in quality_model.score(table, quality_model.fit(table, "label", pooled=0.2, diagonal=0.1)).collect()}

    every = np.vstack(classes)
    scaled = [(x - every.mean(axis=0)) / every.std(axis=0) for x in classes]
    own = [np.cov(x.T, bias=True) for x in scaled]
    pooled = sum(len(x) * c for x, c in zip(scaled, own, strict=True)) / len(every)
    density = []
    for x, c in zip(scaled, own, strict=True):
        c = 0.8 * c + 0.2 * pooled
        c = 0.9 * c + 0.1 * np.diag(np.diag(c)) + 1e-3 * np.eye(size)
        off = np.vstack(scaled) - x.mean(axis=0)
        density.append(np.log(len(x) / len(every)) - 0.5 * np.linalg.slogdet(c)[1] - 0.5 * np.einsum("ni,ij,nj->n", off, np.linalg.inv(c), off))
    want = 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / np.sqrt(size), -700, 700)))
    assert np.allclose([got[row[0]] for row in rows], want, atol=1e-6)
