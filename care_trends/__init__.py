"""Load monthly hospital emergency-care releases and analyse their trends on Spark."""
