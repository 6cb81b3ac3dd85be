"""Reusable, domain-agnostic DataFrame operators. All of them tolerate data skew from hot keys."""
