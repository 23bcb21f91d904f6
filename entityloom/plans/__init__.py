"""Registered jobs: each takes (spark, folder of input tables) and returns a DataFrame.

A job reads the tables it needs, fixes the parameters of its question and
calls the operators. Results are lazy unless the job has to write state.
"""
