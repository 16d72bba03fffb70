"""Brute-force Python reference implementations of queries SQL cannot express. They share no code with the library."""
