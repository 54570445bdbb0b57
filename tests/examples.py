"""Small rating matrices whose expected results can be computed by hand."""

_RATINGS_BY_USER = {
    "u1": {"i1": 5, "i2": 4},
    "u2": {"i1": 1, "i2": 2},
    "u3": {"i1": 5, "i2": 3, "i3": 1, "i7": 5},
    "u4": {"i1": 4, "i2": 3, "i3": 2, "i4": 5},
    "u5": {"i1": 1, "i2": 3, "i3": 5, "i4": 1, "i5": 5},
    "u6": {"i1": 4, "i2": 4},
    "u7": {"i6": 2},
}
TRAIN = [
    (user, item, float(rating))
    for user, row in _RATINGS_BY_USER.items()
    for item, rating in row.items()
]

# (user, item, actual rating, prediction using higher-id neighbors, prediction using all neighbors)
CASES = [
    ("u1", "i4", 5.0, 5.0, 5.0),  # clamped from 6.25
    ("u2", "i4", 1.0, 0.0, 0.0),  # clamped from -0.25
    ("u3", "i5", 4.0, 1.5, 1.5),  # one negatively correlated neighbor
    ("u4", "i1", 4.0, 5.0, 4.612549),  # also in the training set
    ("u4", "i7", 5.0, 3.5, 5.0),  # the only rater has a lower id
    ("u5", "i7", 1.0, 3.0, 1.5),  # no neighbors with a higher id
    ("u6", "i3", 1.0, 4.0, 4.0),  # constant ratings, so no neighbors
    ("u7", "i9", 2.0, 2.0, 2.0),  # unknown item
    ("u9", "i1", 5.0, 0.0, 0.0),  # unknown user, error of exactly 5
    ("u9", "i2", 4.0, 0.0, 0.0),  # error on a bucket boundary
]
TEST = [case[:3] for case in CASES]
EXPECTED_PREDICTIONS = {
    "higher_id": [(user, item, prediction) for user, item, _, prediction, _ in CASES],
    "all": [(user, item, prediction) for user, item, _, _, prediction in CASES],
}

RATINGS_WITH_DUPLICATES = [
    ("a", "x", 1.0),
    ("a", "x", 5.0),
    ("a", "y", 3.0),
    ("b", "x", 2.0),
    ("b", "y", 4.0),
]


def make_polarized_ratings() -> tuple[list[tuple], list[tuple]]:
    """Build train and test rows for two user groups with opposite preferences. The global-mean baseline RMSE is 2."""
    train, test = [], []
    for user in range(200):
        for item in range(60):
            row = (f"u{user}", f"i{item}", 5.0 if user % 2 == item % 2 else 1.0)
            (train if (7 * user + 3 * item) % 5 else test).append(row)
    return train, test
