"""Scores of probabilities, the choice of a search's score, and the early forecast."""

import datetime as dt
import random

import pytest

from adoptscope.modeling import evaluation, forecast, forest, study
from adoptscope.sources.tables import ENGAGEMENT_SCHEMA, USERS_SCHEMA

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def test_roc_area_counts_ordered_pairs(spark):
    draw = random.Random(5)
    rows = [(g, draw.randint(0, 1), draw.choice([0.0, 0.2, 0.2004, 0.2006, 0.5, 0.7, 1.0])) for g in (1, 2) for _ in range(60)]
    rows += [(3, 1, 0.4)]
    found = {r.g: r for r in evaluation.probability_scores(
        spark.createDataFrame(rows, "g int, label int, p double"), "g").collect()}
    for g in (1, 2):
        ones, zeros = ([p for h, label, p in rows if h == g and label == wanted] for wanted in (1, 0))
        pairs = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert found[g].roc_auc == pytest.approx(pairs / len(ones) / len(zeros))
        assert (found[g].tp, found[g].fp) == (sum(p > 0.5 for p in ones), sum(p > 0.5 for p in zeros))
        assert found[g].n == found[g].tp + found[g].fp + found[g].fn + found[g].tn == 60
    assert found[3].roc_auc is None


def test_search_is_ranked_by_the_chosen_score(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    spec = study.SearchSpec(n_candidates=4, n_folds=3, scoring="recall")
    scores = study.stored_search(spark, tables_dir, spec)
    boards = study.best_by_scoring(scores)
    assert {r.scoring for r in boards.collect()} == set(evaluation.SCORINGS)
    assert boards.where("not mean_score between 0 and 1").count() == 0
    f1 = evaluation.top_models(evaluation.cv_score_summary(scores))
    assert boards.where("scoring = 'f1'").drop("scoring").collect() == f1.collect()
    _, meta = study.saved_model(spark, tables_dir, spec)
    best = boards.where("scoring = 'recall' and rank = 1").first()
    assert (meta["scoring"], meta["candidate"], meta["mean_score"]) == ("recall", best.candidate, best.mean_score)
    with pytest.raises(ValueError, match="unknown scoring"):
        study.SearchSpec(scoring="luck")


def accounts(spark, visit_days: dict[int, list[float]]):
    """Accounts that all signed up at ``START``, with visits so many days later; made up."""
    users = [(uid, START.strftime("%Y-%m-%d %H:%M:%S"), "x", None, "SIGNUP", None, 0, 0, 1, None) for uid in visit_days]
    users += [(900, "2024-03-01 00:00:00", "too new", None, "SIGNUP", None, 0, 0, 1, None),
              (901, None, "no sign-up time", None, "SIGNUP", None, 0, 0, 1, None)]
    log = [(START + day * DAY, uid, 1) for uid, days in visit_days.items() for day in days] + [(START + 61 * DAY, None, 1)]
    return spark.createDataFrame(users, USERS_SCHEMA), spark.createDataFrame(log, ENGAGEMENT_SCHEMA)


def test_early_accounts_look_at_early_visits_only(spark):
    users, log = accounts(spark, {1: [0, 1, 2], 2: [0, 2.99, 3, 4], 3: [0, 59.5, 59.9, 60.5], 4: []})
    found = {r.user_id: r for r in forecast.early_accounts(users, log, ["SIGNUP"]).collect()}
    assert {uid: (r.label, r.n_visits) for uid, r in found.items()} == {2: (1, 2), 3: (0, 1), 4: (0, 0)}
    assert found[3].intersession_mu == found[4].intersession_mu == 999 and "usage_tenure" not in found[2]


def test_forecast_covers_every_early_account(spark, tmp_dir):
    users, log = accounts(spark, {uid: [0, 1, 5] if uid % 2 else [0] for uid in range(1, 41)})
    found = forecast.early_adoption_forecast(users, log, f"{tmp_dir}/two").collect()
    assert sorted(r.user_id for r in found) == list(range(1, 41))
    assert all((r.probability > 0.5) == (r.label == 1) for r in found)
    _, meta = forest.load_model(spark, f"{tmp_dir}/two/model")
    assert "n_visits" in meta["features"]
    users, log = accounts(spark, {uid: [0] for uid in range(1, 9)})
    assert {r.probability for r in forecast.early_adoption_forecast(users, log, f"{tmp_dir}/one").collect()} == {0.0}
