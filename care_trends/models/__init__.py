"""Estimation and prediction models built on the monthly table.

Every pass over the rows runs in Spark. Only model parameters are collected to the driver, and their
number scales with the number of periods, or at most logarithmically with that of organisations.
"""
