"""Search spaces and trial sampling for hyperparameter tuning."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Choice:
    options: Sequence

    def at(self, quantile: float):
        return self.options[int(quantile * len(self.options))]


@dataclass(frozen=True)
class Interval:
    low: float
    high: float
    logarithmic: bool = False

    def at(self, quantile: float) -> float:
        if self.logarithmic:
            return self.low * (self.high / self.low) ** quantile
        return self.low + quantile * (self.high - self.low)


Range = Choice | Interval

_MAX_LISTED_COMBINATIONS = 100_000


def integer_range(low: int, high: int) -> Choice:
    return Choice(range(low, high + 1))


def sample_trials(
    search_space: Mapping[str, Range], n_trials: int, seed: int
) -> list[dict]:
    """Sample up to ``n_trials`` distinct hyperparameter combinations, deterministically for a given seed.

    Trials are sampled up front so they can run in parallel. A small enough discrete grid is sampled without
    replacement, or returned in order if it fits within ``n_trials``. Larger grids and spaces with intervals use
    Latin hypercube sampling: each range is split into ``n_trials`` strata, and each stratum is sampled once.
    """
    if n_trials < 1:
        raise ValueError(f"A search needs at least one trial, not {n_trials}")
    rng = random.Random(seed)
    sizes = [
        len(values.options) if isinstance(values, Choice) else math.inf
        for values in search_space.values()
    ]
    if math.prod(sizes) <= _MAX_LISTED_COMBINATIONS:
        combinations = list(
            itertools.product(*(values.options for values in search_space.values()))
        )
        if len(combinations) > n_trials:
            combinations = rng.sample(combinations, n_trials)
    else:
        samples_per_param = [
            [
                values.at((stratum + rng.random()) / n_trials)
                for stratum in rng.sample(range(n_trials), n_trials)
            ]
            for values in search_space.values()
        ]
        combinations = list(dict.fromkeys(zip(*samples_per_param)))
    return [dict(zip(search_space, combination)) for combination in combinations]
