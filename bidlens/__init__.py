"""bidlens: ad-auction log analytics and click prediction on Spark DataFrames.

The package turns raw real-time-bidding tracking calls into one labelled row per
won auction, enriches those rows with geography, language, device, category and
calendar features, reports click rates and shares along many dimensions, and
trains and evaluates click models with MLlib and distributed DataFrame jobs.

Layout:
    sources    readers and writers (Parquet tables, CSV/gzip logs, LIBSVM)
    functions  column expressions (text, time, numeric, hashing)
    operators  DataFrame -> DataFrame building blocks (cleaning, geo, profiles,
               reports, sampling, metrics, campaign analytics)
    ml         design matrices, transforms, SVD, resampling, models, tuning
    plans      end-to-end jobs that read a folder of tables and return a result
    streaming  incremental and streaming maintenance of the auctions table
"""

__version__ = "0.1.0"
