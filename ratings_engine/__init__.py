"""Spark-native rating analytics.

Loads user-movie rating logs and catalogue files, cleans and profiles them,
draws a repeatable stratified holdout with no cold-start test rows, fits
additive bias models (global mean, movie effect, user effect) with optional
shrinkage, tunes the shrinkage penalty over a whole grid in one plan, ranks
movies and compares models by RMSE.  Every operator takes and returns
DataFrames built from native Spark expressions.
"""

__version__ = "0.1.0"
