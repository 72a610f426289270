SELECT location FROM ${city_postings} GROUP BY location
