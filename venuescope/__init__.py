"""venuescope: check-in analytics and venue recommendation on Spark.

The package turns five source tables of a location check-in service (users,
venues, checkins, ratings, socialgraph) into enriched check-ins, user profiles
and a rating matrix, trains a factorisation model, and answers five questions
for every user at once: nearby venues, friends' venues, the next place, the
check-in trajectory and the closest friends.

Every operator is a function from DataFrames to DataFrames; only the modules in
``venuescope.sources`` and ``venuescope.plans`` touch storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "recommender"]
