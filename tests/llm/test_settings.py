"""Test that settings causing incorrect results or an unbounded broadcast are rejected before any job starts."""

from __future__ import annotations

import math

import pytest

from metrolens.llm.fingerprints import fingerprints
from metrolens.llm.jaccard import SimilarityConfig
from metrolens.llm.language_model import TrainingConfig
from metrolens.llm.mixing import MixConfig
from metrolens.llm.packing import SequenceLimits
from metrolens.llm.quality import QualityRule


@pytest.mark.parametrize(
    ("make", "settings"),
    [
        (MixConfig, {"weights": ()}),
        (MixConfig, {"weights": {"a": 0}}),
        (MixConfig, {"weights": (2, -1)}),
        (MixConfig, {"weights": (1,), "budget": math.nan}),
        (MixConfig, {"weights": (1,), "max_epochs": math.inf}),
        (QualityRule, {"name": "short", "measure": "wordz"}),
        (QualityRule, {"name": "short", "measure": "words", "low": 9, "high": 3}),
        (TrainingConfig, {"symbols": 50_000}),
        (TrainingConfig, {"classes": 0}),
        (SimilarityConfig, {"percent": 0}),
        (SequenceLimits, {"segments": 0}),
        (fingerprints, {"docs": None, "samples": 0}),
    ],
)
def test_rejects_invalid_settings(make, settings):
    with pytest.raises(ValueError):
        make(**settings)
