"""Models of the tracked ads: affiliation labels, topics, sentiment, audiences and spend."""
