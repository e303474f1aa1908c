"""Voter-facing reports on votes, districts and legislator profiles."""
