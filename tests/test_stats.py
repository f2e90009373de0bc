"""Test statistics' tails against closed forms."""

import math

import pytest

from depsight.functions import stats

POINTS = [0.0, 0.3, 1.0, 1.999, 2.001, 5.0, 40.0, 1e4]


@pytest.mark.parametrize("t", POINTS)
def test_student_tail_with_few_degrees_of_freedom(t):
    one = 2 / math.pi * math.atan2(1, t)
    root = math.sqrt(2 + t * t)
    two = 2 / (root * (root + t))
    assert stats.student_t_two_sided(t, 1) == pytest.approx(one, rel=1e-11)
    assert stats.student_t_two_sided(-t, 2) == pytest.approx(two, rel=1e-11)


@pytest.mark.parametrize("t", [0.5, 1.96, 3.0, 8.0])
def test_student_tail_nears_the_normal_one(t):
    assert stats.student_t_two_sided(t, 1e9) == pytest.approx(stats.normal_two_sided(t), rel=1e-5)


def test_student_quantile_inverts_the_tail():
    for df in (1, 4, 30, 5000):
        assert stats.student_t_two_sided(stats.student_t_quantile(0.975, df), df) == pytest.approx(0.05, rel=1e-9)


def test_undefined_and_endless_statistics():
    assert math.isnan(stats.student_t_two_sided(float("nan"), 3))
    assert math.isnan(stats.student_t_two_sided(1.0, 0))
    assert stats.student_t_two_sided(float("inf"), 3) == 0.0
