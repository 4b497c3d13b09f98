"""Replace personally identifiable information (PII) with realistic surrogates.

``detection`` finds PII mentions in a text, ``surrogates`` generates keyed replacements, and
``replace`` runs both over a corpus and keeps the surrogates of different entities from colliding.
"""
