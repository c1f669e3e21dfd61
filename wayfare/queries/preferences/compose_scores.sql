SELECT userid, dep, arr, depdate, cabin, rate::DOUBLE AS rate FROM {{composed_routes}}
