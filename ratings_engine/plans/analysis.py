"""The rating analysis as one object that builds each stage once.

Given usable ratings (one current rating per user and movie) and a
catalogue, it draws the stratified holdout, repairs it into a warm-start
train/test split, fits the global-mean, movie and movie-and-user models,
sweeps the shrinkage penalty for the movie-only and the joint model, and
reports rankings and the leaderboard.  Stages are built lazily and shared:
the split, the per-movie sums and the loss curves are written once to the
checkpoint folder, and scalars (the mean, the chosen penalties) are computed
once and used as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.grid import lambda_values
from ratings_engine.operators import cross_validation, distribution, factors, genres, model, ranking, recommend, split, tuning
from ratings_engine.operators.joins import DEFAULT_BROADCAST_ROWS, attach_titles
from ratings_engine.operators.metrics import rmse
from ratings_engine.storage import write_intermediate

BASELINE_METHODS = ("Average of all ratings", "Movie Effects Model", "Movie and User Effects Model")
TUNED_METHOD = "Regularized Movie Effects and Regularized User Effects"


class RatingAnalysis:
    """Split, models, sweeps and reports over one set of usable ratings."""

    def __init__(self, usable: DataFrame, movies: DataFrame | None = None, p: float = 0.1,
                 seed: int = 1, lams: Sequence[float] | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.usable = usable.select("user_id", "movie_id", "rating", "rated_at")
        self.movies = movies
        self.p = p
        self.seed = seed
        self.lams = list(lambda_values() if lams is None else lams)
        self.max_broadcast_rows = max_broadcast_rows

    @classmethod
    def from_holdout(cls, drawn: DataFrame, movies: DataFrame | None = None,
                     lams: Sequence[float] | None = None,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "RatingAnalysis":
        """An analysis over a holdout drawn elsewhere (``is_holdout`` given per row)."""
        analysis = cls(drawn, movies, lams=lams, max_broadcast_rows=max_broadcast_rows)
        analysis.__dict__["drawn"] = drawn
        return analysis

    # -- split -----------------------------------------------------------------
    @cached_property
    def drawn(self) -> DataFrame:
        """Usable ratings with ``stratum`` and ``is_holdout``."""
        return split.stratified_split(self.usable, self.p, self.seed)

    @cached_property
    def sets(self) -> DataFrame:
        """Every usable rating with ``stratum``, ``is_holdout`` and ``is_test``, written once."""
        return write_intermediate(split.warm_start_split(self.drawn), "rating-sets")

    @property
    def train(self) -> DataFrame:
        return self.sets.filter(~F.col("is_test")).select("user_id", "movie_id", "rating")

    @property
    def test(self) -> DataFrame:
        return self.sets.filter(F.col("is_test")).select("user_id", "movie_id", "rating")

    # -- models ------------------------------------------------------------------
    @cached_property
    def movie_sums(self) -> DataFrame:
        """Per-movie rating sum and count over train: one pass that yields ``mu`` and the statistics."""
        return write_intermediate(
            self.train.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")),
            "movie-sums")

    @cached_property
    def mu(self) -> float | None:
        """Mean training rating, from the per-movie sums (no extra pass over train)."""
        row = self.movie_sums.agg(F.sum("rating_sum").alias("s"), F.sum("n_ratings").alias("n")).first()
        return row["s"] / row["n"] if row["n"] else None

    @cached_property
    def stats(self) -> DataFrame:
        """Per-movie ``residual_sum`` and ``n_ratings`` over train, shared by every penalty."""
        return self.movie_sums.select(
            "movie_id", (F.col("rating_sum") - F.col("n_ratings") * F.lit(self.mu)).alias("residual_sum"),
            "n_ratings")

    @cached_property
    def movie_effects(self) -> DataFrame:
        return model.item_effects(self.stats, 0.0)

    @cached_property
    def user_effects(self) -> DataFrame:
        return model.user_effects(self.train, self.movie_effects, self.mu, 0.0, self.max_broadcast_rows)

    def fitted(self, terms: Sequence[str]) -> model.BiasModel:
        return model.BiasModel(
            self.mu,
            self.movie_effects if "movie" in terms else None,
            self.user_effects if "user" in terms else None,
            0.0, self.max_broadcast_rows)

    def predictions(self, terms: Sequence[str]) -> DataFrame:
        return self.fitted(terms).transform(self.test) \
            .select("user_id", "movie_id", "rating", "prediction")

    # -- tuning --------------------------------------------------------------------
    @cached_property
    def movie_curve(self) -> DataFrame:
        curve = tuning.sweep_item_lambda(self.stats, self.test, self.mu, self.lams, self.max_broadcast_rows)
        return write_intermediate(curve, "loss-curve")

    @cached_property
    def joint_curve(self) -> DataFrame:
        curve = tuning.sweep_joint_lambda(self.train, self.stats, self.test, self.mu, self.lams,
                                          self.max_broadcast_rows)
        return write_intermediate(curve, "loss-curve")

    @cached_property
    def movie_choice(self) -> tuple[float | None, float | None]:
        return tuning.best_lambda(self.movie_curve)

    @cached_property
    def joint_choice(self) -> tuple[float | None, float | None]:
        return tuning.best_lambda(self.joint_curve)

    def best_lambdas(self) -> DataFrame:
        rows = [("movie", *self.movie_choice), ("movie_user", *self.joint_choice)]
        return self.usable.sparkSession.createDataFrame(rows, "sweep string, lam double, rmse double")

    def regularized_movie_effects(self, lam: float | None = None) -> DataFrame:
        """Shrunk movie effects at ``lam`` (default: the movie sweep's choice), with ``lam``."""
        lam = self.movie_choice[0] if lam is None else lam
        return self._shrunk_movie_effects(lam).withColumn("lam", F.lit(lam).cast("double"))

    def _shrunk_movie_effects(self, lam: float | None) -> DataFrame:
        """Movie effects at ``lam``; without a penalty (nothing to test on) every effect is null."""
        effects = model.item_effects(self.stats, lam or 0.0)
        return effects if lam is not None else effects.withColumn("movie_effect", F.lit(None).cast("double"))

    def regularized_user_effects(self, lam: float | None = None) -> DataFrame:
        """Shrunk user effects at ``lam`` (default: the joint sweep's choice) on shrunk movie effects."""
        lam = self.joint_choice[0] if lam is None else lam
        return self._shrunk_user_effects(lam).withColumn("lam", F.lit(lam).cast("double"))

    def _shrunk_user_effects(self, lam: float | None) -> DataFrame:
        """User effects at ``lam``, null like the movie effects without a penalty."""
        effects = model.user_effects(self.train, model.item_effects(self.stats, lam or 0.0), self.mu, lam or 0.0,
                                     self.max_broadcast_rows)
        return effects if lam is not None else effects.withColumn("user_effect", F.lit(None).cast("double"))

    def predict_regularized(self) -> DataFrame:
        lam = self.movie_choice[0]
        fitted = model.BiasModel(self.mu, self._shrunk_movie_effects(lam), None, lam or 0.0,
                                 self.max_broadcast_rows)
        return fitted.transform(self.test).select("user_id", "movie_id", "rating", "prediction")

    def final_model(self) -> model.BiasModel:
        """The movie-and-user model at the joint sweep's choice; all effects are null without one."""
        lam = self.joint_choice[0]
        return model.BiasModel(self.mu, self._shrunk_movie_effects(lam), self._shrunk_user_effects(lam),
                               lam or 0.0, self.max_broadcast_rows)

    def final_model_predictions(self) -> DataFrame:
        return self.final_model().transform(self.test).select(
            "user_id", "movie_id", "rating", "movie_effect", "user_effect", "prediction")

    def latent_factor_predictions(self) -> DataFrame:
        """Every usable rating predicted by the final model plus latent tastes learned from train."""
        rows = self.sets.select("user_id", "movie_id", "rating", "is_test")
        base = write_intermediate(self.final_model().transform(rows).select(*rows.columns, "prediction"), "base-predictions")
        if self.joint_choice[0] is None:
            return base.limit(0)
        residuals = base.where("NOT is_test").select("user_id", "movie_id", (F.col("rating") - F.col("prediction")).alias("residual"))
        return factors.add_tastes(base, *factors.latent_factors(residuals))

    def genre_taste_predictions(self) -> DataFrame:
        """Test rows predicted by the final model plus each user's shrunk taste for the movie's genres."""
        names = genres.genre_names(F.col("genres")).alias("names")
        rows = write_intermediate(
            self.final_model().transform(self.sets.select("user_id", "movie_id", "rating", "is_test"))
            .join(self.movies.select("movie_id", "genres"), "movie_id", "left")
            .select("user_id", "movie_id", "rating", "is_test", F.col("prediction").alias("base"), names), "base-predictions")
        residuals = write_intermediate(genres.genre_residuals(rows.where("NOT is_test")), "genre-residuals")
        tested = write_intermediate(genres.known_tastes(rows.where("is_test"), residuals), "tested-tastes")
        lams = F.explode(F.array(*[F.lit(float(lam)) for lam in self.lams])).alias("lam")
        error = F.col("rating") - F.col("base") - genres.mean_taste(F.col("lam"))
        curve = write_intermediate(tested.select("*", lams).groupBy("lam").agg(F.sqrt(F.avg(error * error)).alias("rmse")), "loss-curve")
        lam = F.lit(tuning.best_lambda(curve)[0]).cast("double")
        write_intermediate(residuals.select("user_id", "genre", (F.col("s") / (F.col("n") + lam)).alias("taste"), "n"), "genre-tastes")
        return tested.select("user_id", "movie_id", "rating", F.col("base").alias("base_prediction"),
                             (F.col("base") + genres.mean_taste(lam)).alias("prediction"), lam.alias("lam"))

    def predict_new_movies(self, catalogue: DataFrame) -> DataFrame:
        """Catalogue movies without any usable rating, predicted from the genres of rated ones."""
        weights = genres.genre_weights(self.movie_sums, catalogue, self.mu)
        unrated = catalogue.select("movie_id", "title", "genres").join(self.sets.select("movie_id").distinct(), "movie_id", "left_anti")
        return genres.predict_by_genres(unrated, weights, self.mu)

    def cross_validated_curve(self) -> DataFrame:
        """``lam, cv_rmse, test_rmse, is_chosen``: penalties judged inside train, with the honest error on test."""
        curve = write_intermediate(cross_validation.cross_validate(self.train, self.lams, seed=self.seed), "loss-curve")
        chosen = tuning.best_lambda(curve)[0]
        return curve.withColumnRenamed("rmse", "cv_rmse").join(self.joint_curve.withColumnRenamed("rmse", "test_rmse"), "lam") \
            .select("lam", "cv_rmse", "test_rmse", F.coalesce(F.col("lam") == F.lit(chosen), F.lit(False)).alias("is_chosen"))

    def recommendations(self, k: int = 5) -> DataFrame:
        """Per user the ``k`` unrated movies with the highest final predictions: place, title and prediction."""
        fitted = self.final_model()
        picks = recommend.first_unrated(self.sets, recommend.rank_movies(fitted.movie_effects, "movie_effect"), k)
        rows = attach_titles(fitted.transform(picks), self.movies).select("user_id", "place", "movie_id", "title", "prediction")
        return rows if self.joint_choice[0] is not None else rows.limit(0)

    def evaluate_recommendations(self, k: int = 5) -> DataFrame:
        """Lists of ``k`` by three rankings, made from train and judged on liked test rows."""
        seen = write_intermediate(self.train.join(self.test.select("user_id").distinct(), "user_id", "left_semi"), "seen-movies")
        rankings = {"Number of ratings": self.stats.select("movie_id", F.col("n_ratings").cast("double").alias("movie_effect")),
                    BASELINE_METHODS[1]: self.movie_effects, TUNED_METHOD: self._shrunk_movie_effects(self.joint_choice[0])}
        return reduce(DataFrame.unionByName, [
            recommend.list_quality(recommend.first_unrated(seen, recommend.rank_movies(scores, "movie_effect"), k), self.test, self.mu)
            .select(F.lit(method).alias("method"), "*") for method, scores in rankings.items()])

    def shrinkage_comparison(self) -> DataFrame:
        """Unshrunk and shrunk effect per movie, matched by id, with point size ``sqrt(n)``."""
        lam = self.movie_choice[0]
        n = F.col("n_ratings")
        return self.stats.select(
            "movie_id",
            (F.col("residual_sum") / n).alias("original"),
            (F.col("residual_sum") / (n + F.lit(lam).cast("double"))).alias("regularized"),
            "n_ratings", F.sqrt(n.cast("double")).alias("size"))

    # -- reports -------------------------------------------------------------------
    def baseline_leaderboard(self) -> DataFrame:
        """RMSE of the mean, movie and movie-and-user models, scored in one pass over test."""
        rows = self.fitted(("movie", "user")).attach_effects(self.test)
        mu = F.lit(self.mu).cast("double")
        preds = [mu, mu + F.col("movie_effect"), mu + F.col("movie_effect") + F.col("user_effect")]
        aggs = [F.count(F.lit(1)).alias("n")]
        for k, pred in enumerate(preds):
            err = F.col("rating") - pred
            aggs += [F.count_if(pred.isNull()).alias(f"u{k}"), F.sum(err * err).alias(f"s{k}")]
        scored = rows.agg(*aggs)
        entries = []
        for k, method in enumerate(BASELINE_METHODS):
            value = F.when((F.col("n") > 0) & (F.col(f"u{k}") == 0), F.sqrt(F.col(f"s{k}") / F.col("n")))
            entries.append(F.struct(F.lit(k + 1).cast("long").alias("step"), F.lit(method).alias("method"),
                                    value.alias("rmse")))
        return scored.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    def model_leaderboard(self) -> DataFrame:
        tuned = self.usable.sparkSession.createDataFrame(
            [(4, TUNED_METHOD, self.joint_choice[1])], "step bigint, method string, rmse double")
        return self.baseline_leaderboard().unionByName(tuned)

    def score(self, terms: Sequence[str] = ("movie", "user")) -> DataFrame:
        return rmse(self.predictions(terms))

    def ranked(self, effects: DataFrame, ascending: bool, k: int = 5) -> DataFrame:
        return ranking.rank_items(effects, self.movies, k, ascending)

    def effects_with_titles(self) -> DataFrame:
        return attach_titles(self.movie_effects, self.movies) \
            .select("movie_id", "title", "movie_effect", "n_ratings")

    def effect_histogram(self, bins: int = 10) -> DataFrame:
        return distribution.histogram(self.movie_effects, "movie_effect", bins)

    def user_effect_histogram(self, bins: int = 10) -> DataFrame:
        effects = self.user_effects.select(F.round("user_effect", 12).alias("user_effect"))
        return distribution.histogram(write_intermediate(effects, "user-effects"), "user_effect", bins, "n_users")

    def effect_range(self) -> DataFrame:
        return distribution.value_range(self.movie_effects, "movie_effect")
