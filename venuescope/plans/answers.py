"""One function per published query: read the sources below a folder and answer it.

Each function takes ``(spark, source_dir)``, reads the five source tables with
their declared schemas and returns the query's DataFrame. Functions that
store results write below ``venuescope.storage.data_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from venuescope.operators import checkins as chk
from venuescope.operators import profiles as prof
from venuescope.operators import movements, ranking, scoring, suggestions, trajectory, validation
from venuescope.operators import ratings as rat
from venuescope.recommender import nearby
from venuescope.sources.tables import conform, read_sources
from venuescope.storage import stored


def _src(spark: SparkSession, source_dir: str):
    return read_sources(spark, source_dir)


# Check-in level tables.

def conform_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    return chk.conform_checkins(_src(spark, source_dir).checkins)


def checkins_with_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return chk.checkins_with_venue(s.checkins.drop("created_at"), s.venues).select(
        "id", "user_id", "venue_id", "c_latitude", "c_longitude", "latitude", "longitude")


def checkins_with_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return chk.checkins_with_rating(s.checkins, s.ratings)


def user_checkin_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return chk.user_checkin_total(_src(spark, source_dir).checkins)


def checkin_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return chk.checkin_sequence(_src(spark, source_dir).checkins)


def user_venue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return chk.user_venue_total(_src(spark, source_dir).checkins)


def checkin_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return chk.checkin_offset(s.checkins, s.venues)


def enriched_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched check-ins, also published as the SQL view ``checkins_agg``."""
    s = _src(spark, source_dir)
    df = chk.enriched_checkins(s.checkins, s.venues)
    df.createOrReplaceTempView("checkins_agg")
    return df


def geo_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.functions.geo import geohash

    u = _src(spark, source_dir).users
    return u.select("id", "latitude", "longitude", geohash("latitude", "longitude", 4).alias("gh4"))


# Pair tables.

def pair_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rat.pair_ratings(_src(spark, source_dir).ratings)


def user_venue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return rat.user_venue_summary(s.users, s.checkins, s.ratings)


def friend_venue_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.friend_venue_stats(s.users, s.checkins, s.ratings, s.socialgraph)


def shared_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.shared_venues(s.users, s.checkins, s.ratings, s.socialgraph)


def normalize_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.normalize_scores(s.checkins, s.venues, s.ratings)


# Profiles.

def friend_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.friend_sets(_src(spark, source_dir).socialgraph)


def checkin_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.checkin_history(s.checkins, s.venues, s.ratings)


def checkins_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.checkins_rollup(s.checkins, s.venues, s.ratings)


def profile_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.profile_percentiles_approx(s.users, s.checkins, s.venues, s.ratings)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.active_users(s.users, s.checkins)


def users_with_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.users_with_friends(s.users, s.checkins, s.socialgraph)


def friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.friend_edges(s.users, s.checkins, s.socialgraph)


def user_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.user_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph)


def friend_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.friend_bundles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph)


def linked_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return prof.linked_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph)


# Rankings and cohorts.

def profiles_by_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.profiles_by_activity(s.users, s.checkins)


def top_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.top_active_users(s.users, s.checkins)


def top_connected_users(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.top_connected_users(s.users, s.checkins, s.socialgraph)


def rank_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.rank_per_user(s.users, s.checkins, s.ratings)


def result_page(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return ranking.result_page(s.users, s.checkins)


# Scorers.

def friend_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.friend_recommendations(s.users, s.checkins, s.ratings, s.socialgraph)


def friend_recommendations_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.friend_recommendations(s.users, s.checkins, s.ratings, s.socialgraph, top=10)


def next_place(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.next_place(s.users, s.checkins, s.ratings)


def next_place_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.next_place(s.users, s.checkins, s.ratings, weight="visits")


def friend_closeness(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.friend_closeness(s.users, s.checkins, s.ratings, s.socialgraph)


def friend_closeness_per_venue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return scoring.friend_closeness(s.users, s.checkins, s.ratings, s.socialgraph, per="venue")


def user_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return trajectory.user_trajectory(s.users, s.venues, s.checkins)


def user_trajectory_window(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return trajectory.user_trajectory_window(s.users, s.venues, s.checkins)


def travel_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return trajectory.travel_distance(s.users, s.venues, s.checkins)


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return validation.source_validation(s.users, s.venues, s.checkins, s.ratings, s.socialgraph)


def friend_recommendations_skewed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friend-suggested venues on the friendship graph in which one account lists very many users."""
    s = _src(spark, source_dir)
    edges = conform("socialgraph", spark.read.parquet(f"{source_dir}/socialgraph_skewed.parquet"))
    return scoring.friend_recommendations(s.users, s.checkins, s.ratings, edges)


def recommendation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the friend-suggested and next-place answers foresee where users went next."""
    from venuescope.recommender.backtest import backtest

    s = _src(spark, source_dir)
    return backtest(s.users, s.checkins, s.ratings, s.socialgraph)


def friend_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return suggestions.friend_suggestions(s.users, s.socialgraph)


# Venues by where people go.

def venue_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.venue_transitions(_src(spark, source_dir).checkins)


def new_user_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return movements.new_user_recommendations(s.users, s.venues, s.checkins)


# Demonstration cohorts: the ten most active and the ten best-connected users.

def _active_cohort(s) -> DataFrame:
    return ranking.top_active_users(s.users, s.checkins).select("user_id")


def _connected_cohort(s) -> DataFrame:
    return ranking.top_connected_users(s.users, s.checkins, s.socialgraph).select("user_id")


def top_active_friend_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    edges = ranking.in_cohort(s.socialgraph, _active_cohort(s), col="first_user_id")
    return scoring.friend_recommendations(s.users, s.checkins, s.ratings, edges)


def top_active_next_place(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    cohort = _active_cohort(s)
    return scoring.next_place(ranking.in_cohort(s.users, cohort, col="id"), ranking.in_cohort(s.checkins, cohort),
                              ranking.in_cohort(s.ratings, cohort))


def top_connected_friend_closeness(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    edges = ranking.in_cohort(s.socialgraph, _connected_cohort(s), col="first_user_id")
    return scoring.friend_closeness(s.users, s.checkins, s.ratings, edges)


def top_connected_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    cohort = _connected_cohort(s)
    return trajectory.user_trajectory(ranking.in_cohort(s.users, cohort, col="id"), s.venues,
                                      ranking.in_cohort(s.checkins, cohort))


def top_active_linked_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    # Stored, as many steps ask for these few users.
    cohort = stored(_active_cohort(s), "cohort")
    edges = ranking.in_cohort(s.socialgraph, cohort, col="first_user_id")
    people = stored(cohort.union(edges.select("second_user_id")).distinct(), "cohort-and-friends")
    linked = prof.linked_profiles(ranking.in_cohort(s.users, people, col="id"), s.venues, ranking.in_cohort(s.checkins, people),
                                  ranking.in_cohort(s.ratings, people), edges)
    return ranking.in_cohort(linked, cohort, col="id")


def nearby_by_mean_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    inter = rat.interactions(s.checkins, s.venues, s.ratings)
    return nearby.nearby_by_mean_rating(s.users, s.checkins, nearby.venue_cells(s.venues), inter)


# Storage, SQL and jobs.

def _root(spark: SparkSession, source_dir: str) -> str:
    from venuescope.storage import data_root

    return data_root(spark, source_dir)


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.sources.snapshots import counts_frame, land_snapshots

    rows = land_snapshots(_src(spark, source_dir), _root(spark, source_dir))
    return counts_frame(spark, rows, "table_name")


def venue_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag venues with their cell and store them as the ``venues_tagged`` dataset."""
    from venuescope.sources.snapshots import dataset_path, read_dataset, write_dataset

    path = dataset_path(_root(spark, source_dir), "venues_tagged")
    write_dataset(nearby.venue_cells(_src(spark, source_dir).venues), path)
    return read_dataset(spark, path)


def interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the rating matrix and store it as the ``interactions`` dataset read by training."""
    from venuescope.sources.snapshots import dataset_path, read_dataset, write_dataset

    s = _src(spark, source_dir)
    path = dataset_path(_root(spark, source_dir), "interactions")
    write_dataset(rat.interactions(s.checkins, s.venues, s.ratings), path)
    return read_dataset(spark, path)


def geo_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the geo SQL functions and use them in a SQL query over check-ins."""
    from venuescope.functions.geo import register_sql_functions
    from venuescope.sources.views import publish

    register_sql_functions(spark)
    s = _src(spark, source_dir)
    publish({"checkins": s.checkins, "venues": s.venues})
    return spark.sql(GEO_SQL_QUERY)


GEO_SQL_QUERY = """
SELECT c.id,
       encode_geohash(c.latitude, c.longitude) AS c_gh4,
       approx_dist(v.latitude, v.longitude, c.latitude, c.longitude) AS dst
FROM checkins c
LEFT JOIN venues v ON c.venue_id = v.id
"""


def sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish sources and derived tables under their names; count each through SQL.

    Derived tables are stored first, so statements on their views read them and don't build them again.
    """
    from venuescope.sources.snapshots import dataset_path, read_dataset, write_dataset
    from venuescope.sources.views import publish, view_counts

    s = _src(spark, source_dir)
    frames = dict(s.as_dict())
    derived = {
        "checkins_agg": chk.enriched_checkins(s.checkins, s.venues),
        "social_graph_rollup": prof.friend_sets(s.socialgraph),
        "checkins_rollup": prof.checkins_rollup(s.checkins, s.venues, s.ratings),
        "profiles": prof.user_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph),
    }
    for name, df in derived.items():
        path = dataset_path(_root(spark, source_dir), f"views/{name}")
        write_dataset(df, path)
        frames[name] = read_dataset(spark, path)
    publish(frames)
    return view_counts(spark, list(frames))


def dataset_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write profiles, profiles_complete and interactions, read them back and compare."""
    from venuescope.sources.snapshots import contents, dataset_path, read_dataset, write_dataset

    s = _src(spark, source_dir)
    root = _root(spark, source_dir) + "/roundtrip"
    frames = {
        "profiles": prof.user_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph),
        "profiles_complete": prof.linked_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph),
        "interactions": rat.interactions(s.checkins, s.venues, s.ratings),
    }
    rows = []
    for name, df in frames.items():
        path = dataset_path(root, name)
        # What is written is summed up on its way to storage, so it is computed once and kept nowhere else.
        seen = Observation()
        write_dataset(df.observe(seen, *contents(df)), path)
        back = read_dataset(spark, path)
        written, read = seen.get, back.agg(*contents(back)).first().asDict()
        rows.append((name, written["rows"], read["rows"], written == read))
    return spark.createDataFrame(rows, "dataset string, rows_written bigint, rows_read bigint, same boolean")


def etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.plans.etl import run_etl

    return run_etl(_src(spark, source_dir), _root(spark, source_dir))


def _stored_interactions(spark: SparkSession, source_dir: str) -> str:
    """Store the rating matrix; return its path."""
    from venuescope.sources.snapshots import dataset_path, write_dataset

    s = _src(spark, source_dir)
    path = dataset_path(_root(spark, source_dir), "interactions")
    write_dataset(rat.interactions(s.checkins, s.venues, s.ratings), path)
    return path


def _train(spark: SparkSession, source_dir: str):
    """Store interactions, run the training job on them; return (model path, metrics)."""
    from venuescope.plans.training import run_training

    path = _stored_interactions(spark, source_dir)
    model_path = _root(spark, source_dir) + "/model/als"
    return model_path, run_training(spark, path, model_path, overwrite=True)


def training_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train(spark, source_dir)[1]


def tuned_training_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the whole grid of settings, train with the best one and save the model."""
    from venuescope.plans.training import run_tuned_training

    return run_tuned_training(spark, _stored_interactions(spark, source_dir),
                              _root(spark, source_dir) + "/model/tuned", overwrite=True)


def serving_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.plans.etl import run_etl
    from venuescope.plans.serving import run_serving
    from venuescope.plans.training import run_training
    from venuescope.sources.snapshots import dataset_path

    root = _root(spark, source_dir)
    run_etl(_src(spark, source_dir), root)
    model_path = root + "/model/als"
    run_training(spark, dataset_path(root, "interactions"), model_path, overwrite=True)
    return run_serving(spark, root, model_path, root + "/serving")


# The factorisation model.

def _split(s) -> DataFrame:
    from venuescope.recommender import als

    return als.train_test_split(rat.rated_interactions(s.checkins, s.venues, s.ratings))


def _train_rows(split: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return split.where(F.col("split") == "train").select("user_id", "venue_id", "rating")


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split(_src(spark, source_dir))


def rating_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    return als.venue_mean_rmse(_split(_src(spark, source_dir)))


def als_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    return als.factors(als.fit(_train_rows(_split(_src(spark, source_dir)))))


def als_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    split = _split(_src(spark, source_dir))
    model = als.fit(_train_rows(split))
    return als.predict(model, als.seen_test_rows(split))


def als_top_n(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    return als.top_n(als.fit(_train_rows(_split(_src(spark, source_dir)))))


def als_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    return als.grid_search(_train_rows(_split(_src(spark, source_dir))))


def model_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fitted model, reload it and score the seen test rows with both copies."""
    from pyspark.sql import functions as F

    from venuescope.recommender import als

    split = _split(_src(spark, source_dir))
    model = als.fit(_train_rows(split))
    path = _root(spark, source_dir) + "/model/roundtrip"
    als.save_model(model, path, overwrite=True)
    try:
        als.save_model(model, path, overwrite=False)
    except Exception:
        pass
    else:
        raise RuntimeError("saving over a stored model without overwrite must fail")
    reloaded = als.load_model(path)
    rows = als.seen_test_rows(split).select("user_id", "venue_id")
    a = als.predict(model, rows)
    b = als.predict(reloaded, rows).withColumnRenamed("prediction", "reloaded_prediction")
    return a.join(b, ["user_id", "venue_id"]).select(
        "user_id", "venue_id", "prediction", F.col("reloaded_prediction"))


def nearby_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    s = _src(spark, source_dir)
    model_path, _ = _train(spark, source_dir)
    return nearby.nearby_recommendations(als.load_model(model_path), s.users, s.checkins,
                                         nearby.venue_cells(s.venues))


def top_active_nearby(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.recommender import als

    s = _src(spark, source_dir)
    model_path, _ = _train(spark, source_dir)
    return nearby.nearby_recommendations(als.load_model(model_path), s.users, s.checkins,
                                         nearby.venue_cells(s.venues), cohort=_active_cohort(s))


# Scoring from stored nested profiles.

def _stored_linked_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from venuescope.sources.snapshots import dataset_path, read_dataset, write_dataset

    s = _src(spark, source_dir)
    path = dataset_path(_root(spark, source_dir), "profiles_complete")
    write_dataset(prof.linked_profiles(s.users, s.venues, s.checkins, s.ratings, s.socialgraph), path)
    return read_dataset(spark, path)


def flatten_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return prof.flatten_history(_stored_linked_profiles(spark, source_dir))


def friend_recommendations_from_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.friend_recommendations_from_profiles(_stored_linked_profiles(spark, source_dir))
