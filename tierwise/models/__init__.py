"""Models trained on historical platform data.

Predictive models are trained on data before a cutoff date and evaluated on the later data. They
write their predictions and a single-row ``<table>_quality`` report to the warehouse in
``output_dir``.
"""
