"""DataFrame transformations and models.

- General: ``joins``, ``ranking``, ``components``, ``statistics``, ``describe``, ``scaling``, ``metrics``, ``tuning``.
- Invoice lines: ``validation``, ``cleaning``, ``outliers``, ``anomalies``, ``products``, ``sales``, ``sketches``.
- Customers: ``profile``, ``rfm_history``, ``churn``.
- Segments: ``segments``, ``clustering``, ``cells``, ``silhouette``, ``interpreter``, ``rules``, ``importance``.
- Merchandising: ``baskets``, ``itemsets``, ``associations``, ``affinity``, ``recommendations``, ``pricing``.
- Demand: ``demand``, ``timeseries``, ``forecasting``, ``arima``.
- Marketplace pages: ``catalogue``.

A parameter named ``lines`` expects conformed invoice lines or clean transactions. Operators documented as requiring
a materialized DataFrame scan it multiple times; see ``tillwise.runtime.materialize``.
"""
