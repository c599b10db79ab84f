"""Dashboard reports.

Reports read revenue rows and movies from `takings` and aggregate by join key before joining.
"""
