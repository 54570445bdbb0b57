"""Pure-Python reference neighborhood model using exact fractions, for brute-force comparisons on small tables."""

import math
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from statistics import fmean


@cache
def correlation(shared: tuple[tuple[float, float], ...]) -> float:
    if not shared:
        return 0.0
    xs, ys = ([Fraction(value) for value in ratings] for ratings in zip(*shared))
    mean_x = sum(xs) / len(xs)
    mean_y = sum(ys) / len(ys)
    denom_sq = sum((x - mean_x) ** 2 for x in xs) * sum((y - mean_y) ** 2 for y in ys)
    pearson = (
        sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys)) / math.sqrt(denom_sq)
        if denom_sq
        else 0.0
    )
    return pearson if abs(pearson) > 1e-9 else 0.0


class ReferenceModel:
    def __init__(
        self,
        rows: Iterable[tuple],
        neighbors: str = "higher_id",
        nearest: int | None = None,
        corated_means=False,
    ):
        self.neighbors = neighbors
        self.nearest = nearest
        self.corated_means = corated_means
        self.cells = defaultdict(dict)
        self.ratings = defaultdict(list)
        for user, item, rating in rows:
            self.cells[user][item] = max(rating, self.cells[user].get(item, rating))
            self.ratings[user].append(rating)

    def weight(self, user: str, other: str) -> float:
        user_ratings = self.cells.get(user, {})
        other_ratings = self.cells[other]
        return correlation(
            tuple(
                (rating, other_ratings[item])
                for item, rating in user_ratings.items()
                if item in other_ratings
            )
        )

    def shared_ratings(self, user: str, other: str) -> list[float]:
        return [
            rating
            for item, rating in self.cells[other].items()
            if item in self.cells[user]
        ]

    def centre(self, user: str, voter: str) -> float:
        return fmean(
            self.shared_ratings(user, voter)
            if self.corated_means
            else self.ratings[voter]
        )

    def voters(self, user: str, item: str) -> dict[str, float]:
        raters = [
            other
            for other, ratings in self.cells.items()
            if item in ratings and other != user
        ]
        candidates = [
            other
            for other in raters
            if self.neighbors == "all" or other.encode() > user.encode()
        ]
        weights = {
            other: weight
            for other in candidates
            if (weight := self.weight(user, other))
        }
        if not self.nearest:
            return weights

        def sort_key(other: str) -> tuple:
            return (
                -round(weights[other], 9),
                -len(self.shared_ratings(user, other)),
                other.encode(),
            )

        return {
            other: weights[other]
            for other in sorted(weights, key=sort_key)[: self.nearest]
            if weights[other] > 0
        }

    def predict(self, user: str, item: str) -> float:
        if user not in self.ratings:
            return 0.0
        voters = self.voters(user, item)
        weighted_sum = sum(
            weight * (self.cells[voter][item] - self.centre(user, voter))
            for voter, weight in voters.items()
        )
        offset = weighted_sum / sum(map(abs, voters.values())) if voters else 0.0
        return min(5.0, max(0.0, fmean(self.ratings[user]) + offset))


def root_mean_square(errors: Iterable[float]) -> float:
    return math.sqrt(fmean(error**2 for error in errors))
