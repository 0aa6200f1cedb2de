"""Exact and approximate analyses of kitchen delays by location, time and severity."""
