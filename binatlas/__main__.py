from binatlas.cli import main

main()
