"""Second-stage ranking: boosted trees that rank each user's candidates, and model explainability."""
