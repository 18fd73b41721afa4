"""The threshold of the URL filter counts every URL at its score."""

from __future__ import annotations

import math

import numpy as np

from cloudspend.llm.url_filter import best_threshold


def test_threshold_weighs_all_urls_at_a_score():
    scores = np.array([-1.0, 0.0, 1.0])
    assert best_threshold(scores, np.array([1.0, 50_000, 9]), np.array([90_000.0, 2, 1])) == -0.5
    assert best_threshold(scores, np.array([1.0, 2, 50_000]), np.array([9.0, 90_000, 1])) == 0.5
    assert best_threshold(scores, np.array([1.0, 2, 3]), np.zeros(3)) == -math.inf
