"""Reports over the ride history: data quality, ridership, stations and routes."""
