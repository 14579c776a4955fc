"""Tests for the attention network's gradients, attention weights and held-out accuracy."""

import numpy as np
import pytest

from martworks.llm import attention
from martworks.llm.attention import (
    Pass,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from martworks.llm.corpus import read_table
from martworks.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 1])
    bags = [rng.normal(size=(size, attention.N_FEATURES)) for size in (1, 3, 5)]
    weights = attention.initial_weights(TrainingConfig(hidden=4), 0.3) | {
        "score": rng.normal(size=4)
    }

    def compute_loss(overrides):
        scores = Pass(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in Pass(weights, bags).gradients(labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-3), name
