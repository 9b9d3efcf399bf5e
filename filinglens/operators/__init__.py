"""DataFrame transformations. Companies are always processed by key column, never in a driver-side loop.

`keyed`, `ordered`, `graph` and `neighbours` provide skew-resistant primitives; the other modules
implement the accounting and valuation rules.
"""
